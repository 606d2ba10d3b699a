"""Zone importance in the trip-flow network (PageRank by power iteration).

Nodes are zone ids, edge weights are trip counts.  Each step spreads every
zone's rank over its outgoing trips, adds the teleport share and hands the
rank of zones without outgoing trips (dangling) evenly to all zones:

    rank'(v) = 0.15/N + 0.85 * (sum_u rank(u) w(u,v) / W(u) + D/N)

Because ranks sum to one, D/N folds into a single per-step constant,
(1 - 0.85 * S)/N, where S is the rank that did flow along edges.  The
edge table is aggregated once from the trips (a partial aggregation, so a
busy zone costs nothing extra) and hash-partitioned by source zone; the
rank table is partitioned the same way, so each step's join shuffles only
the rank contributions.  Lineage is cut with checkpoints every block of
steps, and the loop stops when the L1 change over a block of steps (an
upper bound of the last step's change) is below tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import shared_dir

DAMPING = 0.85
ROWS_PER_PARTITION = 500_000


def zone_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, w): trips between two known zone ids, repeats counted."""
    return (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def _step(ranks: DataFrame, edges: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    # Every node enters the sum with zero inflow, so zones without incoming
    # trips keep a row, with no join against the node list.
    flow = (
        edges.join(ranks.withColumnRenamed("node", "src"), "src")
        .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("inflow"))
        .unionByName(nodes.select("node", F.lit(0.0).alias("inflow")))
        .groupBy("node")
        .agg(F.sum("inflow").alias("inflow"))
    )
    # The total that flowed along edges; one row per zone, so one task.
    flowed = F.sum("inflow").over(Window.partitionBy())
    return flow.select(
        "node",
        (F.lit(DAMPING) * F.col("inflow") + (F.lit(1.0) - F.lit(DAMPING) * flowed) / F.lit(float(n))).alias("rank"),
    )


def zone_flow_rank(
    trips: DataFrame,
    tolerance: float = 1e-11,
    max_steps: int = 500,
    block: int = 8,
) -> DataFrame:
    """Stationary visiting probability of each zone id over trips.

    Returns (location_id int, rank double), ranks summing to one.
    """
    shared_dir(trips.sparkSession)
    weighted = zone_edges(trips).checkpoint()
    # The loop works on zone pairs, whose number is bounded by the square of
    # the zone count whatever the number of trips; a few partitions hold it.
    pairs = weighted.count()
    partitions = max(1, min(int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // ROWS_PER_PARTITION))
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        weighted.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(partitions, "src")
        .checkpoint()
    )
    nodes = (
        weighted.select(F.col("src").alias("node"))
        .union(weighted.select(F.col("dst").alias("node")))
        .distinct()
        .repartition(partitions, "node")
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("location_id"), F.lit(0.0).alias("rank"))
    # Start from each zone's share of incoming trips (blended with the
    # uniform vector so every zone starts positive): closer to the answer
    # than a uniform start, so fewer steps are needed.  The fixed point does
    # not depend on the start.
    inflow = weighted.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_w"))
    total = float(weighted.agg(F.sum("w")).first()[0])
    ranks = (
        nodes.join(inflow, "node", "left")
        .select("node", (F.lit(0.15 / n) + F.lit(0.85) * F.coalesce("in_w", F.lit(0.0)) / F.lit(total)).alias("rank"))
        .checkpoint()
    )
    steps = 0
    while steps < max_steps:
        start = ranks
        for _ in range(block):
            ranks = _step(ranks, edges, nodes, n)
            steps += 1
        ranks = ranks.checkpoint()
        change = (
            ranks.join(start.withColumnRenamed("rank", "before"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("before"))).alias("l1"))
            .first()["l1"]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"the ranks still change by {change} after {steps} steps")
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank").orderBy(
        F.col("rank").desc(), "location_id"
    )
