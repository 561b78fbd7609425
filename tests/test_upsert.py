"""Merging deliveries keeps the latest row per key, and replays change nothing."""

from pathlib import Path

from hydrogrid.plans import upsert

RAW = ("Hidro string, time int, TipoEtapa string, id bigint, BarName string, CMgBar double, "
       "DemBarP double, DemBarE double, PerBarP double, PerBarE double, BarRetP double, "
       "BarRetE double, src_pos bigint")


def _rows(spark, data):
    return upsert.bus_delivery(spark.createDataFrame(data, RAW))


def test_latest_row_wins_and_replay_is_idempotent(spark, scratch):
    table = f"{scratch}/bus"
    # Made-up rows: key (Sim1, 1, 1) is revised twice, the last time to a null cost.
    first = [("Sim 1", 1, "B1", 1, "Bus A", 10.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1),
             ("Sim 1", 2, "B1", 1, "Bus A", 11.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 2),
             ("Sim 2", 1, "B1", 1, "Bus A", 20.0, 2.0, 2.0, 0.0, 0.0, 0.0, 0.0, 3)]
    second = [("Sim  1", 1, "B1", 1, "Bus A", 12.0, 1.5, 1.0, 0.0, 0.0, 0.0, 0.0, 4),
              ("Sim 1", 1, "B1", 1, "Bus  A", None, 1.6, 1.0, 0.0, 0.0, 0.0, 0.0, 5)]
    upsert.merge_delivery(spark, table, _rows(spark, first), upsert.BUS_COLUMNS)
    upsert.merge_delivery(spark, table, _rows(spark, second), upsert.BUS_COLUMNS)
    got = {(r["hydro"], r["id"], r["time"]): (r["CMgBar"], r["DemBarP"], r["src_pos"])
           for r in upsert.read_table(spark, table, upsert.BUS_COLUMNS).collect()}
    expected = {("Sim1", 1, 1): (None, 1.6, 5), ("Sim1", 1, 2): (11.0, 1.0, 2),
                ("Sim2", 1, 1): (20.0, 2.0, 3)}
    assert got == expected
    upsert.merge_delivery(spark, table, _rows(spark, first), upsert.BUS_COLUMNS)
    again = {(r["hydro"], r["id"], r["time"]): (r["CMgBar"], r["DemBarP"], r["src_pos"])
             for r in upsert.read_table(spark, table, upsert.BUS_COLUMNS).collect()}
    assert again == expected


def test_labels_that_look_like_numbers_stay_text(spark, scratch):
    table = f"{scratch}/numbers"
    # Made-up labels: '007' and '7' are two hydrologies.
    data = [(label, 1, "B1", bus, "Bus", 10.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, pos)
            for pos, (label, bus) in enumerate((h, b) for h in ("007", "7") for b in range(40))]
    for _ in range(2):
        upsert.merge_delivery(spark, table, _rows(spark, data), upsert.BUS_COLUMNS)
    stored = upsert.read_table(spark, table, upsert.BUS_COLUMNS)
    assert sorted((r["hydro"], r["id"]) for r in stored.collect()) == sorted((d[0], d[3]) for d in data)
    assert len(list(Path(table).glob("hydro=7/*.parquet"))) == 1


def test_a_large_hydrology_is_written_by_many_tasks(spark, scratch):
    # Made-up rows: one hydrology holds nearly all.
    rows = spark.range(0, 200_000, 1, 32).selectExpr("if(id < 100, 'Sim 1', 'Sim 2') Hidro", "int(id % 48) time", "'B1' TipoEtapa", "id", "uuid() BarName", "rand() CMgBar",
                                           *[f"rand() {c}" for c in ("DemBarP", "DemBarE", "PerBarP", "PerBarE", "BarRetP", "BarRetE")], "id src_pos")
    table, small = f"{scratch}/large", {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.shuffle.partitions": "32"}
    old = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        upsert.merge_delivery(spark, table, upsert.bus_delivery(rows), upsert.BUS_COLUMNS)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    files = {h: len(list(Path(table).glob(f"hydro=Sim{h}/*.parquet"))) for h in (1, 2)}
    assert files[1] == 1 and files[2] > 8
    assert upsert.read_table(spark, table, upsert.BUS_COLUMNS).count() == 200_000
