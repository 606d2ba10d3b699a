"""Groups of zones that trade more trips than their traffic explains.

The quality of a grouping (its modularity) is the share of trips that stay inside
groups, less the share that would if trips picked their ends by traffic alone.  Groups
grow in rounds: every zone looks for the group that it fits best, and half of
the zones, another half each time, may move there.  If all moved at once,
neighbours would swap places forever.  When moves stop paying off, each
group becomes one node and the rounds go on with those, until groups stay as they are.

Trips are summed up per pair of zones first, so the rounds handle a
table whose size follows the number of zones, not of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.plans.network import ROWS_PER_PARTITION, zone_edges
from hackney.session import fresh_dir

#: The least gain in quality that counts as one, and how many rounds may pass without.
GAIN, PATIENCE = 1e-4, 3


def zone_trading_groups(trips: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(location_id, group_id): every zone of a trip and the smallest zone id of its group.

    Trips with a NULL zone don't count.  Zones only join groups they trade with, so a zone whose trips
    all stay inside it is a group of its own.
    """
    edges = _stored(zone_edges(trips))
    ends = F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    between = F.when(F.col("src") != F.col("dst"), F.col("w")).otherwise(0.0)
    partitions = max(1, edges.count() // ROWS_PER_PARTITION)
    links = edges.select(ends.alias("ends"), between.alias("w")).groupBy("ends.a", "ends.b").agg(F.sum("w").alias("w"))
    links = _stored(links, partitions)
    total = links.agg(F.sum("w")).first()[0] or 0.0
    found = _stored(links.select(F.col("a").alias("location_id"), F.col("a").alias("node")).distinct(), partitions)
    while total:
        groups = _settle(links, total, partitions, max_rounds)
        # Names say nothing here: a lone node can be in a group named after one that left it.
        nodes, left = groups.agg(F.count("node"), F.count_distinct("group")).first()
        if left == nodes:
            break
        found = _stored(found.join(groups, "node").select("location_id", F.col("group").alias("node")), partitions)
        names = [groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")) for end in ("a", "b")]
        merged = links.join(names[0], "a").join(names[1], "b").groupBy(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
        links = _stored(merged.agg(F.sum("w").alias("w")), partitions)
    least = found.groupBy("node").agg(F.min("location_id").alias("group_id"))
    return found.join(least, "node").select(F.col("location_id").cast("int"), F.col("group_id").cast("int"))


def _stored(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write a table of the rounds and read it back.

    A checkpoint would keep the size that Spark guessed for the joins before it.  Those guesses
    multiply from round to round, until planning takes longer than the work.
    """
    path = fresh_dir(df.sparkSession, "trading-groups")
    (df.coalesce(partitions) if partitions else df).write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    # In a single partition, a small table is joined and summed up without any shuffle.
    return stored.coalesce(partitions) if partitions else stored


def _settle(links: DataFrame, total: float, partitions: int, max_rounds: int) -> DataFrame:
    """(node, group) after nodes moved between groups until the quality stopped rising.

    ``links`` holds every pair in both directions, and what a node trades within itself.
    """
    groups = links.groupBy(F.col("a").alias("node")).agg((F.sum("w") / total).alias("traffic")).withColumn("group", F.col("node"))
    groups = _stored(groups, partitions)
    best, best_quality, idle = groups, float("-inf"), 0
    outward = links.where("a <> b").select(F.col("a").alias("to"), F.col("b").alias("node"), (F.col("w") / total).alias("w"))
    for number in range(max_rounds):
        sizes = groups.groupBy("group").agg(F.sum("traffic").alias("size"))
        own = groups.select("node", "traffic", F.col("group").alias("own"))
        # Every node also considers the group it is in, even if it trades with none of the others there.
        traded = outward.join(groups.select("node", "group"), "node").select(F.col("to").alias("node"), "group", "w")
        traded = traded.union(groups.select("node", "group", F.lit(0.0))).coalesce(partitions).groupBy("node", "group").agg(F.sum("w").alias("w"))
        stays = F.col("group") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("traffic")).otherwise(0.0)
        fits = traded.join(sizes, "group").join(own, "node").withColumn("fit", F.col("w") - F.col("traffic") * others)
        choice = fits.groupBy("node", "traffic", "own").agg(
            F.max(F.struct("fit", (-F.col("group")).alias("order"))).alias("top"),
            F.max(F.when(stays, F.col("fit"))).alias("fit"),
        )
        better = F.col("top.fit") > F.col("fit") + 1e-12
        turn = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0
        moved = F.when(better & turn, -F.col("top.order")).otherwise(F.col("own")).alias("group")
        after = _stored(choice.select("node", "traffic", moved, "fit", better.alias("better")), partitions)
        # Summed over all nodes, the fit is the quality before this round's moves, but for a constant.
        quality, unsettled = after.agg(F.sum("fit"), F.bool_or("better")).first()
        if quality > best_quality + GAIN:
            best, best_quality, idle = groups, quality, 0
        else:
            idle += 1
        if not unsettled or idle == PATIENCE:
            return groups if quality > best_quality else best
        groups = after.select("node", "traffic", "group")
    return best
