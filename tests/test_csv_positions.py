"""File-order positions of CSV rows survive splitting files into many tasks."""

from pyspark.sql import functions as F

from hydrogrid.sources.readers import read_csv_text


def test_positions_follow_file_order_across_splits(spark, scratch):
    # Made-up rows; each file is big enough to be cut into several splits.
    for f in range(3):
        lines = ["k,v"] + [f"{f},{i}" for i in range(20000)]
        with open(f"{scratch}/part-{f}.csv", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_csv_text(spark, scratch, ["k", "v"], position=True)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 6
        rows = df.select(F.col("k").cast("int"), F.col("v").cast("int"), "src_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 60000
    assert len({r["src_pos"] for r in rows}) == 60000
    ordered = [(r["k"], r["v"]) for r in sorted(rows, key=lambda r: r["src_pos"])]
    assert ordered == [(f, i) for f in range(3) for i in range(20000)]
