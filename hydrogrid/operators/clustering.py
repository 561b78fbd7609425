"""Scenario reduction: group hydrologies with similar bus-cost profiles.

A hydrology's profile is its bus series' marginal costs over (bus, block)
cells. Clusters come from Lloyd's k-means run as DataFrame joins: every
round joins the cost cells with the k centroids on (bus, block) -- k rows per
cell, k being a small constant -- sums squared differences per (scenario,
centroid), assigns each scenario to its nearest centroid, and averages the
members' costs per cell to move the centroids. Rounds end when an assignment
comes up again; a digest of it is all that is compared. A distance is the root
of the mean squared difference over the cells that a scenario and a centroid
share, so gapped series need no filling and are not favoured.

Initial centroids are chosen deterministically by farthest-point seeding,
starting from the hydrology closest to the all-hydrology mean; a hydrology
that shares no cell with any centroid is farthest. Each cluster's
representative is its member closest to the centroid (ties: the smaller
scenario number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.operators import analytics
from hydrogrid.operators import dimensions as dims
from hydrogrid.operators import series as ser
from hydrogrid.session import ensure_checkpoint_dir


def _cells(case: Case) -> DataFrame:
    return (ser.bus_series(case).where(F.col("marginal_cost").isNotNull())
            .select("scenario", "id", "time", F.col("marginal_cost").alias("cost")))


def _distances(cells: DataFrame, centroids: DataFrame) -> DataFrame:
    """(scenario, cluster, distance) over the cells both hold."""
    return (cells.join(centroids, ["id", "time"], "inner")
            .groupBy("scenario", "cluster")
            .agg(F.sqrt(F.avg(F.pow(F.col("cost") - F.col("center"), 2))).alias("distance")))


def _nearest(dist: DataFrame) -> DataFrame:
    w = Window.partitionBy("scenario").orderBy("distance", "cluster")
    return (dist.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("scenario", "cluster", "distance"))


def scenario_clusters(case: Case, k: int = 3) -> DataFrame:
    """scenario, hydro, cluster, distance to its centroid, representative scenario of the cluster.

    Every hydrology has a row; one without costs, or with none where any centroid has some,
    has a null cluster.
    """
    spark = case.spark
    ensure_checkpoint_dir(spark)
    cells = _cells(case).checkpoint(eager=True)
    scenarios = cells.select("scenario").distinct()
    k = max(1, min(k, scenarios.count()))

    def centroid_of(members: DataFrame, cluster: int) -> DataFrame:
        return (cells.join(members, "scenario", "left_semi").groupBy("id", "time")
                .agg(F.avg("cost").alias("center")).withColumn("cluster", F.lit(cluster)))

    seed = analytics.representative_scenario(case).select("scenario")
    centroids = centroid_of(seed, 0).checkpoint(eager=True)
    for c in range(1, k):
        near = scenarios.join(_nearest(_distances(cells, centroids)), "scenario", "left")
        far = near.orderBy(F.col("distance").desc_nulls_first(), F.col("scenario").asc()).limit(1)
        centroids = centroids.unionByName(centroid_of(far.select("scenario"), c)) \
            .checkpoint(eager=True)

    seen = set()
    while True:
        assignment = _nearest(_distances(cells, centroids)).checkpoint(eager=True)
        digest = assignment.agg(F.sum(F.xxhash64("scenario", "cluster").cast("decimal(38,0)"))).first()[0]
        if digest in seen:
            break
        seen.add(digest)
        centroids = (cells.join(assignment.select("scenario", "cluster"), "scenario")
                     .groupBy("cluster", "id", "time").agg(F.avg("cost").alias("center"))
                     .checkpoint(eager=True))

    final = _distances(cells, centroids).join(assignment.select("scenario", "cluster"),
                                              ["scenario", "cluster"])
    w = Window.partitionBy("cluster").orderBy("distance", "scenario")
    reps = (final.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("cluster", F.col("scenario").alias("representative")))
    return (dims.scenario_numbers(case).select("scenario", "hydro")
            .join(final.join(reps, "cluster"), "scenario", "left")
            .select("scenario", "hydro", F.col("cluster").cast("int"), "distance",
                    "representative"))
