"""Passages that documents share with earlier documents.

Texts are cut into chunks where a gear rolling hash of the last bytes meets a
condition, so the cuts depend on the content alone: text inserted before a
passage moves its chunks but does not change them.  Chunks are compared by digest,
and from equal ones on the texts themselves, so a passage has its true ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.llm.words import mix, slices
from hackney.session import shared_dir

#: One random number per byte value.
_GEAR = np.random.default_rng(3).integers(0, 1 << 16, 256, dtype=np.uint16)
#: A chunk ends where these bits of the rolling hash are zero: every 32 bytes on average.
_CUT = np.uint16(31 << 11)
#: Bytes that reach the bits of _CUT.
_REACH = 16
#: Bytes in common chunks from which two texts are compared, and how far.
SEED, REACH = 40, 128
#: Seeds whose places are sent to every task, at 32 bytes a seed; more are joined by document.
SENT = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of these bytes end; the last one ends with the data."""
    gear = _GEAR[data]
    rolled = gear.copy()
    for back in range(1, min(_REACH, len(data))):
        rolled[back:] += gear[:-back] << np.uint16(back)
    cuts = np.flatnonzero((rolled & _CUT) == 0) + 1
    return cuts if len(cuts) and cuts[-1] == len(data) else np.append(cuts, len(data))


def _digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each chunk, from its bytes and their places in it."""
    sizes = np.diff(np.append(starts, len(data)))
    place = (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.uint64)
    return mix(np.add.reduceat(mix((data.astype(np.uint64) + np.uint64(1)) * _FACTOR + place), starts))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, size, digest) of every chunk; start and size in bytes."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in slices(texts):
            rows, begins, sizes, digests = [], [], [], []
            for i, text in enumerate(texts[part], part.start):
                if text:
                    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                    ends = chunk_ends(data)
                    starts = np.concatenate(([0], ends[:-1]))
                    rows.append(np.full(len(ends), i))
                    begins.append(starts)
                    sizes.append(ends - starts)
                    digests.append(_digests(data, starts).view(np.int64))
            if rows:
                columns = [pa.array(np.concatenate(x)) for x in (begins, sizes, digests)]
                ids = batch.column("id").take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "start", "size", "digest"])


def repeated_passages(
    docs: DataFrame, min_bytes: int = 200, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of each document that an earlier document holds as well.

    Returns one row per passage: the id, ``start_byte`` and ``end_byte`` in
    the UTF-8 text, and ``first_doc_id``, a document with a smaller id in which the
    passage stands whole.  Chunks in common only show where to look: from there
    the texts are compared byte by byte to where they part, and the passage
    found has ``min_bytes`` bytes or more.  More than 50 words have that many.

    The first document of a passage keeps it and has no row for it.  NULL and empty texts and rows
    without an id have no passages; rows that repeat an id count as one document.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    chunks = docs.mapInArrow(_chunks, "id long, start long, size long, digest long").select(
        "id", F.col("start").cast("int").alias("start"), F.col("size").cast("int").alias("size"), "digest"
    )
    first = chunks.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    again = chunks.join(first.drop("last"), "digest").where("first.id < id")
    # What two documents share stands in both at the same distance, here ``shift``.
    shared = again.select(
        "id", F.col("first.id").alias("other"), (F.col("first.start") - F.col("start")).alias("shift"), "start", (F.col("start") + F.col("size")).alias("end")
    )
    seeds = _joined(shared.distinct()).where(F.col("end") - F.col("start") >= SEED).checkpoint()
    longer = _extended(seeds, docs)
    return _joined(longer).where(F.col("end") - F.col("start") >= min_bytes).select(
        F.col("id").alias(id_column), F.col("start").alias("start_byte"), F.col("end").alias("end_byte"), F.col("other").alias("first_doc_id")
    )


_MATCH = ["id", "other", "shift"]


def _joined(matches: DataFrame) -> DataFrame:
    """Matches (id, other, shift, start, end) with those that touch or overlap joined."""
    order = Window.partitionBy(*_MATCH).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    runs = matches.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*_MATCH, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _extended(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """The seeds, each lengthened at both ends as far as both texts agree, by REACH bytes at most.

    Only the bytes around the ends are taken from the texts, once for each place.
    """
    ends = seeds.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
    place = F.when(F.col("front"), F.col("start")).otherwise(F.col("end"))
    sides = F.array(F.struct(F.col("id").alias("doc"), place.alias("at")), F.struct(F.col("other").alias("doc"), (place + F.col("shift")).alias("at")))
    asked = ends.select(*_MATCH, "start", "end", "front", F.explode(sides).alias("side")).select("*", "side.*").drop("side")
    # A place is one number, twice its position and one more at a front.
    places = asked.groupBy(F.col("doc").alias("id")).agg(F.collect_set(F.col("at").cast("long") * 2 + F.col("front").cast("int")).alias("places"))
    if seeds.count() <= SENT:
        places = F.broadcast(places)
    around = docs.join(places, "id").select("id", "text", "places").mapInArrow(_around, "doc long, at int, front boolean, bytes binary")
    both = (
        asked.join(around, ["doc", "at", "front"])
        .groupBy(*_MATCH, "start", "end", "front")
        .agg(F.min("bytes").alias("one"), F.max("bytes").alias("two"))
    )
    grown = both.mapInPandas(_agree, "id long, other long, shift int, start int, end int")
    return grown.groupBy(*_MATCH, "start", "end").count().drop("count")


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before (backwards) or after each place of a text."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(column.to_pylist() for column in batch.columns)):
            data = (text or "").encode("utf-8", "surrogatepass")
            for at, front in ((place >> 1, place & 1 == 1) for place in places):
                rows.append((doc, at, front, data[max(0, at - REACH) : at][::-1] if front else data[at : at + REACH]))
        types = (pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "at", "front", "bytes"])


def _agree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        more = np.array([len(commonprefix(pair)) for pair in zip(frame["one"], frame["two"])], np.int64)
        front = frame["front"].to_numpy()
        frame["start"] -= np.where(front, more, 0)
        frame["end"] += np.where(front, 0, more)
        yield frame[["id", "other", "shift", "start", "end"]]
