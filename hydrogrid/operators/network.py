"""The transmission network and the hydro cascades as graphs of DataFrames.

Vertices and edges stay distributed. Iterative algorithms run a fixed plan per
round and stop on a one-number convergence test (a count or a sum), so only
that number reaches the Spark driver; each round's state is checkpointed to
the session's checkpoint folder to cut lineage, so a lost executor costs one
round, never the whole history.

* islands: minimum-label propagation with pointer jumping (label <- label of
  label), which halves chain lengths each round;
* hop distance: breadth-first frontier expansion, one round per hop;
* cascades: pointer jumping (doubling) to each plant's last downstream plant,
  and leaf peeling (Kahn's order) to count upstream plants.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.session import ensure_checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _real_bus(c) -> F.Column:
    return c.isNotNull() & (c != 0)


def network_buses(case: Case) -> DataFrame:
    """bus_id of every bus of the results or the line catalog (0 and null excluded)."""
    ends = case.line_info.select(F.explode(F.array("bus_a", "bus_b")).alias("bus_id"))
    ids = case.bus_results.select(F.col("id").alias("bus_id")).unionByName(ends)
    return ids.where(_real_bus(F.col("bus_id"))).distinct()


def network_edges(case: Case) -> DataFrame:
    """Undirected connections (src, dst) in both directions; parallel lines count once."""
    lines = case.line_info.where(_real_bus(F.col("bus_a")) & _real_bus(F.col("bus_b")))
    fwd = lines.select(F.col("bus_a").alias("src"), F.col("bus_b").alias("dst"))
    rev = lines.select(F.col("bus_b").alias("src"), F.col("bus_a").alias("dst"))
    return fwd.unionByName(rev).where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) with component = least vertex id of its connected component.

    ``vertices`` has column ``vertex``; ``edges`` has ``src``, ``dst`` in both directions.
    """
    labels = _checkpoint(vertices.select("vertex", F.col("vertex").alias("label")))
    total = labels.agg(F.sum("label")).first()[0]
    while True:
        nbr = (edges.join(labels.select(F.col("vertex").alias("dst"), F.col("label").alias("l")),
                          "dst")
               .groupBy(F.col("src").alias("vertex")).agg(F.min("l").alias("m")))
        hooked = (labels.join(nbr, "vertex", "left")
                  .select("vertex", F.least("label", F.coalesce("m", "label")).alias("label")))
        jumped = (hooked.join(hooked.select(F.col("vertex").alias("label"),
                                            F.col("label").alias("l2")), "label", "left")
                  .select("vertex", F.least("label", F.coalesce("l2", "label")).alias("label")))
        labels = _checkpoint(jumped)
        new_total = labels.agg(F.sum("label")).first()[0]
        # Labels only decrease, so an unchanged sum means nothing changed.
        if new_total == total:
            break
        total = new_total
    return labels.select("vertex", F.col("label").alias("component"))


def network_islands(case: Case) -> DataFrame:
    """bus_id, island (least bus id of its component), island_size."""
    vertices = network_buses(case).select(F.col("bus_id").alias("vertex"))
    comp = connected_components(vertices, network_edges(case))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("island_size"))
    return (comp.join(sizes, "component")
            .select(F.col("vertex").alias("bus_id"), F.col("component").alias("island"),
                    "island_size"))


def bus_degree(case: Case) -> DataFrame:
    """bus_id, lines touching it (a loop counts once), distinct neighbouring buses."""
    rows = case.line_info.select("id", "bus_a", "bus_b")
    ends = rows.select("id", F.explode(F.array(
        F.struct(F.col("bus_a").alias("bus"), F.col("bus_b").alias("other")),
        F.struct(F.col("bus_b").alias("bus"), F.col("bus_a").alias("other")))).alias("e"))
    ends = ends.select("id", "e.bus", "e.other").where(_real_bus(F.col("bus")))
    other = F.when(_real_bus(F.col("other")) & (F.col("other") != F.col("bus")), F.col("other"))
    per = ends.groupBy("bus").agg(F.count_distinct("id").alias("lines"),
                                  F.count_distinct(other).alias("neighbors"))
    return (network_buses(case).join(per.withColumnRenamed("bus", "bus_id"), "bus_id", "left")
            .select("bus_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("neighbors", F.lit(0)).cast("long").alias("neighbors")))


def hop_distance(case: Case, source: int) -> DataFrame:
    """bus_id, hops: least number of lines from ``source`` to every reachable bus."""
    edges = network_edges(case)
    src = F.lit(source).cast("long")
    visited = _checkpoint(network_buses(case).where(F.col("bus_id") == src)
                          .select("bus_id", F.lit(0).alias("hops")))
    frontier = visited
    for k in count(1):
        nxt = (frontier.join(edges, frontier["bus_id"] == edges["src"])
               .select(F.col("dst").alias("bus_id")).distinct()
               .join(visited, "bus_id", "left_anti")
               .select("bus_id", F.lit(k).alias("hops")))
        nxt = _checkpoint(nxt)
        if nxt.isEmpty():
            break
        visited = _checkpoint(visited.unionByName(nxt))
        frontier = nxt
    return visited.select("bus_id", F.col("hops").cast("int"))


def parallel_lines(case: Case) -> DataFrame:
    """Bus pairs joined by two or more catalog lines, whatever their orientation."""
    rows = case.line_info.where(F.col("bus_a").isNotNull() & F.col("bus_b").isNotNull())
    return (rows.groupBy(F.least("bus_a", "bus_b").alias("bus_lo"),
                         F.greatest("bus_a", "bus_b").alias("bus_hi"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("lines") >= 2))


def cascade_links(case: Case) -> DataFrame:
    """id, link: each plant's downstream plant (null when none or not in the catalog)."""
    ids = case.generator_info.select("id").distinct()
    targets = ids.select(F.col("id").alias("link"))
    links = (case.generator_info.select("id", F.col("serie_hidro_gen").alias("link"))
             .where(_real_bus(F.col("link")))
             .join(targets, "link", "left_semi"))
    return ids.join(links, "id", "left").select("id", "link")


def _roots(links: DataFrame, n: int) -> DataFrame:
    """id, root, depth by pointer doubling; a path that repeats an id gives nulls."""
    state = _checkpoint(links.select(
        "id", F.coalesce("link", "id").alias("ptr"),
        F.when(F.col("link").isNotNull(), 1).otherwise(0).cast("long").alias("dist")))
    while True:
        nxt = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("dist").alias("dist2"))
        state = _checkpoint(state.join(nxt, "ptr", "left")
                            .select("id", F.coalesce("ptr2", "ptr").alias("ptr"),
                                    (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist")))
        # Unsettled: the pointer is not at a chain end yet and the path is still short.
        ends = state.where(F.col("dist") == 0).select(F.col("id").alias("ptr"))
        unsettled = (state.where(F.col("dist") <= n).join(ends, "ptr", "left_anti")
                     .where(F.col("ptr") != F.col("id")))
        if unsettled.isEmpty():
            break
    ends = state.where(F.col("dist") == 0).select(F.col("id").alias("ptr"), F.lit(True).alias("end"))
    ok = F.col("end").isNotNull() & (F.col("dist") <= n)
    return (state.join(ends, "ptr", "left")
            .select("id", F.when(ok, F.col("ptr")).alias("root"),
                    F.when(ok, F.col("dist")).cast("int").alias("depth")))


def _upstream(links: DataFrame) -> DataFrame:
    """id, upstream: how many other plants' paths pass through each plant.

    Leaves are peeled round by round, each passing its accumulated count to its
    downstream plant. Plants left when nothing more peels lie on cycles; every
    plant of such a component reaches every cycle member.
    """
    state = _checkpoint(links.select("id", "link", F.lit(1).cast("long").alias("size"),
                                     F.lit(False).alias("done")))
    while True:
        alive = state.where(~F.col("done"))
        fed = alive.where(F.col("link").isNotNull()).select(F.col("link").alias("id")).distinct()
        leaves = alive.join(fed, "id", "left_anti").select("id", "link", "size")
        if leaves.isEmpty():
            break
        gift = (leaves.where(F.col("link").isNotNull()).groupBy(F.col("link").alias("id"))
                .agg(F.sum("size").alias("gift")))
        leaf_ids = leaves.select("id", F.lit(True).alias("leaf"))
        state = _checkpoint(
            state.join(gift, "id", "left").join(leaf_ids, "id", "left")
            .select("id", "link", (F.col("size") + F.coalesce("gift", F.lit(0))).alias("size"),
                    (F.col("done") | F.coalesce("leaf", F.lit(False))).alias("done")))
    peeled = state.where(F.col("done")).select("id", (F.col("size") - 1).alias("upstream"))
    cyc = state.where(~F.col("done"))
    vertices = cyc.select(F.col("id").alias("vertex"))
    cyc_edges = cyc.select(F.col("id").alias("src"), F.col("link").alias("dst"))
    edges = cyc_edges.unionByName(cyc_edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    comp = connected_components(vertices, edges)
    totals = (cyc.join(comp.select(F.col("vertex").alias("id"), "component"), "id")
              .groupBy("component").agg(F.sum("size").alias("total")))
    on_cycle = (comp.join(totals, "component")
                .select(F.col("vertex").alias("id"), (F.col("total") - 1).alias("upstream")))
    return peeled.unionByName(on_cycle)


def hydro_cascades(case: Case) -> DataFrame:
    """id, root (last plant downstream), depth (links followed), upstream plant count."""
    def build():
        links = _checkpoint(cascade_links(case))
        n = links.count()
        return (_roots(links, n).join(_upstream(links), "id", "left")
                .select("id", F.col("root").cast("long"), "depth",
                        F.col("upstream").cast("long")))
    return case.memo("hydro_cascades", build)


def cascade_generation(case: Case) -> DataFrame:
    """Generation of each river chain of two or more plants, per scenario and block."""
    from hydrogrid.operators import series as ser
    chains = hydro_cascades(case).where(F.col("root").isNotNull())
    big = chains.groupBy("root").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    members = chains.join(big.select("root"), "root").select("id", "root")
    return (ser.generator_series(case).join(members, "id")
            .groupBy("scenario", "time", "root")
            .agg(F.count(F.lit(1)).alias("plants"), F.sum("CenPgen").alias("generation")))


def reservoir_energy(case: Case) -> DataFrame:
    """Energy stored in each reservoir, start and end, counting every plant that its water passes on the way down.

    id, name, plants (on the path, the reservoir's own included), water_yield (sum of their efficiencies),
    start_energy and end_energy (volume above the least one, times water_yield). A null on the path makes
    the yield null; a path that meets a plant twice has neither plants nor yield. Of rows that share an id,
    the least counts. Each round doubles the stretch of the path that a plant has summed up.
    """
    plants = case.generator_info.groupBy("id").agg(F.min(F.struct(
        "CenName", "efficiency", "VembIn", "VembFin", "VembMin", "serie_hidro_gen")).alias("p")).select("id", "p.*")
    links = plants.where(_real_bus(F.col("serie_hidro_gen"))).select("id", F.col("serie_hidro_gen").alias("next")) \
        .join(plants.select(F.col("id").alias("next")), "next", "left_semi")
    state = _checkpoint(plants.join(links, "id", "left").select("id", "next", F.lit(1).alias("plants"), F.col("efficiency").alias("water_yield")))
    longest, reach = state.count(), 1
    while reach <= longest and not state.where("next is not null").isEmpty():
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("plants").alias("more"), F.col("water_yield").alias("below"))
        state = _checkpoint(state.join(ahead, "next", "left").select(
            "id", F.col("then").alias("next"), (F.col("plants") + F.coalesce("more", F.lit(0))).alias("plants"),
            F.when(F.isnull("next"), F.col("water_yield")).otherwise(F.col("water_yield") + F.col("below")).alias("water_yield")))
        reach *= 2
    ended = lambda c: F.when(F.isnull("next"), F.col(c)).alias(c)
    energy = lambda volume: (F.col(volume) - F.col("VembMin")) * F.col("water_yield")
    return plants.where("VembIn is not null or VembFin is not null").join(state.select("id", ended("plants"), ended("water_yield")), "id") \
        .select("id", F.col("CenName").alias("name"), "plants", "water_yield", energy("VembIn").alias("start_energy"), energy("VembFin").alias("end_energy"))
