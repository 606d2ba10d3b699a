"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` can reach.

    Returns (node, component), one row per node that has a link.  Every round
    takes the smallest label among a node's neighbours and then follows that
    label's own label, so long chains shrink fast.  Labels are
    checkpointed after each round; rounds go on until no label changes.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        beyond = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = (
            lower.join(beyond, "next")
            .select("node", F.col("component").alias("old"), F.least("next", "beyond").alias("component"))
            .checkpoint()
        )
        labels = moved.drop("old")
        if moved.where("component <> old").isEmpty():
            return labels
