"""Packing of documents into training sequences that all have the same mixture.

Every value of a column, such as the source, has a queue of tokens.  Each
sequence is filled by deficit round-robin: a queue's credit grows by its share
of the sequence, it gives as many whole tokens as it has credit for, and the
fraction left is carried to the next sequence.  The largest queue fills the
few places that the fractions leave.  A queue's credit before any sequence
follows from the sequence's number alone, so tasks fill their parts of the
corpus side by side and carry the credit across partitions without meeting.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.llm.pieces import PieceEncoder, parts, word_encoder
from hackney.session import fresh_dir

#: Bits of the fractions in which credit is counted.
_BITS = 24
#: Starts of queues in parts of the input that are sent to every task; more are joined by key.
_SENT = 500_000
#: Pieces that are cut at once.
_AT_ONCE = 1 << 16

_encoders: dict[str, PieceEncoder] = {}


class Rounds:
    """What each queue gives to each sequence, for queues of ``totals`` tokens, the largest first."""

    def __init__(self, totals: list[int], length: int) -> None:
        self.length, tokens = length, sum(totals)
        credit = [0] + [(total * length << _BITS) // tokens for total in totals[1:]]
        self.whole = np.array([c >> _BITS for c in credit], np.int64)
        self.fraction = np.array([c & ((1 << _BITS) - 1) for c in credit], np.int64)
        # Sequences that all queues can still serve in full; what is left then is packed without a mixture.
        self.mixed = bisect_right(range(tokens // length + 1), totals[0], key=lambda w: int(self.given(np.array([w]))[0, 0])) - 1
        self.served = self.given(np.array([self.mixed]))[0]
        self.rest = np.concatenate(([0], np.cumsum(np.array(totals) - self.served)))

    def given(self, sequences: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has given before each of the sequences."""
        number = sequences[:, None]
        out = number * self.whole + (number * self.fraction >> _BITS)
        out[:, 0] = sequences * self.length - out[:, 1:].sum(axis=1)
        return out

    def sequence_of(self, queue: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The sequence that takes the token at each place of its queue."""
        share = self.whole + self.fraction / (1 << _BITS)
        share[0] = self.length - share.sum()
        found = np.clip(place / np.maximum(share[queue], 1e-9), 0, self.mixed).astype(np.int64)
        row = np.arange(len(queue))
        while (late := self.given(found)[row, queue] > place).any():
            found -= late
        while (early := (self.given(found + 1)[row, queue] <= place) & (found < self.mixed)).any():
            found += early
        return found

    def rest_sequences(self) -> np.ndarray:
        """Where the sequences of the rest end: full ones, then one for each power of two, which need no padding."""
        left = int(self.rest[-1])
        full = left // self.length
        powers = [1 << b for b in reversed(range(self.length.bit_length())) if left % self.length >> b & 1]
        return np.cumsum([self.length] * full + powers)


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    length: int = 4096,
    end_id: int = 2,
    by: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the tokens of all documents into sequences of at most ``length``.

    Every sequence holds the values of ``by`` in the proportions that they have
    in the whole corpus, to a token.  Returns one row per piece of a document:
    the id, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``,
    the tokens as little-endian unsigned 32-bit integers.  Each document ends
    with ``end_id``.  Only the last few sequences are shorter than ``length``;
    each of them has a power of two, so that nothing needs padding.

    A value with less than about the square root of ``length`` tokens a
    sequence would be cut into crumbs.  Such values share one queue, where the
    order of the input mixes them.  NULL is a value like any other.  A NULL or
    empty text is the end token alone; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary_path) or _encoders.setdefault(vocabulary_path, word_encoder(vocabulary.value))
        return _encode(batches, encoder, end_id)

    # Stored, so that the numbers of the parts stay the same and nothing is encoded twice.
    path = fresh_dir(spark, "packing")
    docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(by).cast("string").alias("queue"), F.col(text_column).alias("text")
    ).mapInArrow(encode, "id long, queue string, part long, before long, n long, ids binary").write.parquet(path)
    encoded = spark.read.parquet(path)

    sums = encoded.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    most = isqrt(length) - 1
    own = sums.groupBy("queue").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "queue").limit(most).collect()
    numbers = F.broadcast(
        spark.createDataFrame([(r["queue"], i) for i, r in enumerate(own)], "name string, number int")
    )
    # Queues run through the parts in order; where values share one, their parts follow each other.
    order = Window.partitionBy("number").orderBy("part", "queue").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sums.join(numbers, F.col("queue").eqNullSafe(F.col("name")), "left")
        .select("queue", "part", "n", F.coalesce("number", F.lit(most)).alias("number"))
        .withColumn("first", F.coalesce(F.sum("n").over(order), F.lit(0)))
    )
    totals = [r["n"] for r in placed.groupBy("number").agg(F.sum("n").alias("n")).orderBy("number").collect()]
    if not totals:
        totals = [1]
    # The shared queue is the last one, and may be the largest.
    first = max(range(len(totals)), key=totals.__getitem__)
    totals[0], totals[first] = totals[first], totals[0]
    number = F.when(F.col("number") == 0, first).when(F.col("number") == first, 0).otherwise(F.col("number"))
    rounds = Rounds(totals, length)
    starts = placed.select(F.col("queue").alias("name"), F.col("part").alias("in_part"), number.alias("number"), "first")
    if starts.count() <= _SENT:
        starts = F.broadcast(starts)
    return (
        encoded.join(starts, (F.col("part") == F.col("in_part")) & F.col("queue").eqNullSafe(F.col("name")))
        .select("id", "number", (F.col("first") + F.col("before")).alias("place"), "ids")
        .mapInArrow(
            lambda batches: _cut(batches, rounds),
            "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
        .withColumnRenamed("id", id_column)
    )


def _encode(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of each document, and the tokens before it in the part for the same queue."""
    part, sums = TaskContext.get().partitionId(), {}
    for batch in batches:
        for first, number in parts(batch.column("text")):
            rows = batch.slice(first, number)
            ids, counts = encoder.encode(rows.column("text"))
            ends = np.cumsum(counts)
            # The end token follows each document.
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends += np.arange(1, len(ends) + 1)
            before = []
            for queue, n in zip(rows.column("queue").to_pylist(), (counts + 1).tolist()):
                before.append(sums.get(queue, 0))
                sums[queue] = before[-1] + n
            offsets = pa.array(np.concatenate(([0], 4 * ends)), pa.int64())
            blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            columns = [rows.column("id"), rows.column("queue"), pa.array([part] * len(ends), pa.int64())]
            columns += [pa.array(before, pa.int64()), pa.array(counts + 1), blobs.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "queue", "part", "before", "n", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], rounds: Rounds) -> Iterator[pa.RecordBatch]:
    """The pieces of each document and their places."""
    ends = rounds.rest_sequences()
    for batch in batches:
        if not batch.num_rows:
            continue
        queue, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("number", "place"))
        texts = batch.column("ids").to_pylist()
        size = np.array([len(x) // 4 for x in texts])
        served = rounds.served[queue]
        # Mixed sequences hold what stands before ``served`` in the queue; the rest follows, queue by queue.
        inner = np.clip(served - place, 0, size)
        first, last = (rounds.sequence_of(queue, x) for x in (place, place + np.maximum(inner, 1) - 1))
        mixed = np.where(inner > 0, last - first + 1, 0)
        behind = rounds.rest[queue] + np.maximum(place - served, 0)
        low = np.searchsorted(ends, behind, "right")
        high = np.searchsorted(ends, behind + size - inner - 1, "right")
        total = np.cumsum(mixed + np.where(inner < size, high - low + 1, 0))
        for start in range(0, int(total[-1]), _AT_ONCE):
            at = np.arange(start, min(start + _AT_ONCE, int(total[-1])))
            doc = np.searchsorted(total, at, "right")
            k = at - np.where(doc > 0, total[doc - 1], 0)
            row, q, in_mix = np.arange(len(at)), queue[doc], k < mixed[doc]
            sequence = np.where(in_mix, first[doc] + k, 0)
            given, then = rounds.given(sequence), rounds.given(sequence + 1)
            # In the document, a piece goes from where the sequence begins to take from the queue to where it ends.
            begin = np.maximum(given[row, q] - place[doc], 0)
            end = np.minimum(then[row, q] - place[doc], inner[doc])
            earlier = np.cumsum(then - given, axis=1)[row, q] - (then - given)[row, q]
            offset = earlier + place[doc] + begin - given[row, q]
            tail = np.where(in_mix, 0, low[doc] + k - mixed[doc])
            if len(ends):
                opens = np.where(tail > 0, ends[tail - 1], 0)
                begin = np.where(in_mix, begin, inner[doc] + np.maximum(opens - behind[doc], 0))
                end = np.where(in_mix, end, np.minimum(inner[doc] + ends[tail] - behind[doc], size[doc]))
                offset = np.where(in_mix, offset, np.maximum(behind[doc] - opens, 0))
                sequence = np.where(in_mix, sequence, rounds.mixed + tail)
            ids = [texts[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), begin.tolist(), end.tolist())]
            columns = [batch.column("id").take(pa.array(doc))]
            columns += [pa.array(x) for x in (begin, end - begin, size[doc], sequence, offset)] + [pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
