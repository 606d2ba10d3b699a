"""Sampling of documents so that their tokens meet target shares.

Targets are given per column, such as source, language and topic.  Iterative
proportional fitting rakes the weights of all combinations of values to
every column's shares in turn until all hold.  Each document is then
drawn with the probability of its combination.  Weights and targets are
tables, so every value has a target of its own, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.topics import with_topics
from hackney.session import fresh_dir, shared_dir

TOLERANCE = 1e-6
ROUNDS = 100
#: Combinations up to this number are sent to every task; more are joined by key.
SENT = 100_000


def document_tokens(text_column: str = "text") -> Column:
    """Words as a measure of tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text_column, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def token_sums(docs: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """Tokens of each combination of values, as a stored table.

    ``weight`` is the combination's part in the mix before any raking: its tokens.
    """
    shared_dir(docs.sparkSession)
    counted = docs.select(*columns, document_tokens(text_column).alias("n_tokens"))
    sums = counted.groupBy(*columns).agg(F.sum("n_tokens").alias("tokens"))
    return sums.withColumn("weight", F.col("tokens").cast("double")).checkpoint()


def tempered(sums: DataFrame, power: float = 0.9) -> DataFrame:
    """The combinations with their weights evened out: each to ``power``."""
    return sums.withColumn("weight", F.pow("weight", F.lit(power)))


def column_shares(sums: DataFrame) -> DataFrame:
    """Targets (column, value, share): what each value has of the weights.

    As they come from the combinations that occur, these can meet all of them at once.
    """
    total = sums.agg(F.sum("weight")).first()[0] or 1.0
    parts = [
        sums.where(F.col(column).isNotNull())
        .groupBy(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"))
        .agg((F.sum("weight") / total).alias("share"))
        for column in sums.columns[:-2]
    ]
    return reduce(DataFrame.union, parts).where("share > 0")


def _stored(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write the combinations of a round and read them back.

    A checkpoint would keep the size that Spark guessed for the joins before it.  Those guesses
    multiply from round to round, until planning takes longer than the work.
    """
    path = fresh_dir(df.sparkSession, "mixing")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    # In a single partition, a small table is joined and summed up without any shuffle.
    return stored.coalesce(partitions or 1 + stored.count() // SENT)


def _correct(weight: np.ndarray, groups: list[tuple[np.ndarray, np.ndarray]], steps: int = 100) -> np.ndarray:
    """Bring weights to their groups' shares where rounds would take too long.

    Rounds hardly move weight between parts of the table that only a few scarce combinations
    join.  Newton's method scales all groups at once instead, so it ends at the
    same weights in a few steps.  A step that comes no nearer to the shares isn't taken.
    """
    rows, at, wanted, n = np.flatnonzero(weight), [], [], 0
    for codes, share in groups:
        _, first, codes = np.unique(codes[rows], return_index=True, return_inverse=True)
        at.append(codes + n)
        wanted.append(share[rows][first])
        n += len(first)
    at, wanted, found = np.array(at), np.concatenate(wanted), weight[rows]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(at.ravel(), np.tile(values, len(at)), n)

    missing = wanted - sums(found)
    for _ in range(steps):
        if np.abs(missing).sum() <= TOLERANCE / 10 * found.sum():
            break
        # Conjugate gradients find by how much each group has to be scaled.
        each, scale, rest = np.maximum(sums(found), 1e-300), np.zeros(n), missing
        along = rest / each
        size = first = rest @ along
        for _ in range(2 * n):
            change = sums(found * along[at].sum(axis=0))
            if size <= 1e-12 * first or (bend := along @ change) <= 0:
                break
            scale, rest = scale + size / bend * along, rest - size / bend * change
            size, before = rest @ (rest / each), size
            along = rest / each + size / before * along
        by, length = scale[at].sum(axis=0), 1.0
        while length > 1e-6:
            tried = found * np.exp(np.clip(length * by, -50, 50))
            left = wanted - sums(tried)
            if np.abs(left).sum() < np.abs(missing).sum():
                break
            length /= 2
        else:
            break
        found, missing = tried, left
    corrected = weight.copy()
    corrected[rows] = found
    return corrected


def _fit(batches: Iterator[pa.RecordBatch], wanted: dict[str, str], rounds: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The same rounds as in ``rake`` over combinations that fit into one task, until weights settle."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    weight = table["weight"].to_numpy()
    groups = [
        (pa.array(table[group].to_pylist()).dictionary_encode("encode").indices.to_numpy(), table[share].to_numpy())
        for group, share in wanted.items()
    ]
    for _ in range(rounds):
        before = weight
        for codes, share in groups:
            found = np.bincount(codes, weight)[codes]
            weight = np.divide(weight * share, found, out=np.zeros(len(weight)), where=found > 0)
        if np.abs(weight - before).sum() <= 1e-9 * weight.sum():
            break
    weight = _correct(weight, groups)
    yield from table.set_column(table.schema.get_field_index("weight"), "weight", pa.array(weight)).to_batches()


def rake(sums: DataFrame, targets: DataFrame) -> DataFrame:
    """Scale the weights until their sums for each column have the target shares.

    ``targets`` has (column, value, share).  Values without a target, NULL
    included, together get what is left of 1.  Shares of values without weight are
    spread over the others.  Raises ValueError if the shares can't hold
    together, which only gaps in the combinations can cause.  Where gaps only slow the
    fitting down, it ends after ``ROUNDS`` rounds, as near to the shares as these get.
    """
    names = sums.columns
    total = sums.agg(F.sum("weight")).first()[0]
    if not total:
        return sums
    listed = dict(targets.groupBy("column").agg(F.sum("share")).collect())
    # The group of a value is the value itself, or NULL for all that have no target.
    raked, wanted = sums, {}
    for i, column in enumerate(c for c in names[:-2] if c in listed):
        own = targets.where(F.col("column") == column).select(F.col("value").alias(f"_{i}"), F.col("share").alias("_share"))
        raked = raked.join(own, F.col(column).cast("string") == F.col(f"_{i}"), "left")
        raked = raked.withColumn(f"_share{i}", F.coalesce("_share", F.lit(max(0.0, 1 - listed[column])))).drop("_share")
        wanted[f"_{i}"] = f"_share{i}"
    raked = _stored(raked)
    partitions = 1 + raked.count() // SENT
    for group, share in wanted.items():
        occurring = raked.where("weight > 0").groupBy(group).agg(F.first(share).alias("share"))
        found = occurring.agg(F.sum("share")).first()[0]
        if not found:
            raise ValueError("no value with a target share occurs")
        raked = raked.withColumn(share, F.col(share) * (total / found))
    if partitions == 1:
        raked = _stored(raked.mapInArrow(lambda batches: _fit(batches, wanted), raked.schema), 1)

    gap = last = float("inf")
    for _ in range(ROUNDS):
        gaps = [
            raked.groupBy(group).agg(F.abs(F.sum("weight") - F.first(share)).alias("gap"), F.sum("weight").alias("sum"))
            .where("sum > 0").select("gap")
            for group, share in wanted.items()
        ]
        before, last = last, gap
        gap = reduce(DataFrame.union, gaps).agg(F.sum("gap")).first()[0] if gaps else 0.0
        if gap <= TOLERANCE * total:
            return raked.select(names)
        if gap > 0.999 * last and last > 0.999 * before:
            # The shares come no nearer.
            raise ValueError("the target shares contradict each other for the combinations that occur")
        for group, share in wanted.items():
            found = raked.groupBy(F.col(group).alias("_group")).agg(F.sum("weight").alias("_sum"))
            scaled = F.when(F.col("_sum") > 0, F.col("weight") * F.col(share) / F.col("_sum")).otherwise(0.0)
            raked = raked.join(found, F.col(group).eqNullSafe(F.col("_group"))).withColumn("weight", scaled)
            raked = raked.drop("_group", "_sum")
        raked = _stored(raked, partitions)
    return raked.select(names)


def even_mix(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``mix_sources`` with evened-out targets for each column.

    A value's target share follows its tokens to a power below one, so scarce values gain.
    The corpus's own token sums are then raked to these shares, which keeps the
    combinations as close to the corpus as the targets allow.  Documents without a
    ``topic`` column get one that is learnt from their words.
    """
    if "topic" in columns and "topic" not in docs.columns:
        docs = with_topics(docs)
    sums = token_sums(docs, columns)
    return mix_sources(docs, sums, column_shares(tempered(sums)))


def mix_sources(
    docs: DataFrame,
    sums: DataFrame,
    targets: DataFrame,
    budget: float = 0.6,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``probability``, ``sampled`` and ``copies`` to every document.

    ``sums`` comes from ``token_sums`` for the same documents, ``tempered`` or not, and is raked to
    ``targets``, a table as of ``column_shares``.  The mix meets all shares in expectation and has
    ``budget`` times the tokens of the documents.  Where a combination is too scarce for
    its share, its documents come more than once: ``copies`` says how often.  So a rare
    label takes no more from the others than its own share.

    The draw is a hash of the id and the text, so it is the same on every run
    and rows that repeat go together.  An empty text has no tokens and stays with its
    combination's probability.  An empty table stays empty.
    """
    raked = rake(sums, targets).where("tokens > 0")
    tokens, weight = raked.agg(F.sum("tokens"), F.sum("weight")).first()
    rate = F.col("weight") / F.col("tokens") * (budget * (tokens or 0) / (weight or 1.0))
    columns = sums.columns[:-2]
    rates = raked.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(columns)), rate.alias("_rate"))
    if rates.count() <= SENT:
        rates = F.broadcast(rates)
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(columns)]
    draw = F.pmod(F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (
        docs.join(rates, same, "left")
        .withColumn("_rate", F.coalesce("_rate", F.lit(0.0)))
        .withColumn("probability", F.least("_rate", F.lit(1.0)))
        .withColumn("copies", (F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("int")).cast("int"))
        .withColumn("sampled", F.col("copies") > 0)
        .drop("_rate", *(f"_{i}" for i in range(len(columns))))
    )
