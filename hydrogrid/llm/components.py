"""Connected components of an undirected graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the least node of its component.

    Returns one row per node: node, root. Loops and repeated edges are allowed; an edge with
    a null end is ignored. Every round takes the least label among a node's neighbours and
    then the label of that label, so long chains shorten by doubling. Rounds end when no
    label changes. Labels are aggregated before they are shuffled, so a node with very many
    edges is no burden, and each round is checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a is not null and b is not null")
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")) \
        .select("node", F.least("node", "other").alias("root")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        least = labels.join(near, "node") \
            .select("node", F.col("root").alias("was"), F.least("root", "near").alias("step"))
        jumped = least.join(labels.select(F.col("node").alias("step"), F.col("root").alias("jump")), "step") \
            .select("node", "was", F.least("step", "jump").alias("root")).checkpoint()
        labels = jumped.select("node", "root")
        if jumped.where("was <> root").isEmpty():
            return labels
