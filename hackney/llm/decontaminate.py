"""Search for benchmark items inside long documents.

An item of a few dozen words is a tiny part of a long document, so their
Jaccard similarity is near zero however much of the item is copied.  The
search therefore works by size: items are partitioned by their number of
shingles, and for each partition a document is read in windows
twice as long as its largest item, half a window apart.  Every passage of an item's length then
lies within one window, where containment means a Jaccard similarity that
min-hashes find.  Candidates are verified by exact shingle containment in the
whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.words import hash_factors, shingles, slices, word_hashes

#: Chance that an item at the threshold meets none of its min-hashes.
MISS = 1e-5
#: Items that one search holds in memory; more items take more searches.
ITEMS = 50_000


class ItemIndex:
    """Min-hashes and shingles of benchmark items, partitioned by size."""

    def __init__(self, items: list[tuple], words: int, percent: int) -> None:
        self.words, self.percent = words, percent
        flat, counts = shingles(*word_hashes([text for _, text in items]), words)
        ends = np.cumsum(counts)
        sets = [np.unique(flat[end - n : end]) for end, n in zip(ends, counts)]
        named = [(item, s) for (item, _), s in zip(items, sets) if item is not None and len(s)]
        self.names = [item for item, _ in named]
        self.sets = [s for _, s in named]
        # All items of a partition have between half and the whole of its size.
        self.partitions = []
        sizes = np.array([len(s) for s in self.sets])
        size_class = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int) if len(sizes) else sizes
        for power in np.unique(size_class):
            members = np.flatnonzero(size_class == power)
            size = 1 << int(power)
            # The worst case: the smallest item, at the threshold, in a full window.
            least = max(1, size / 2) * percent / 100
            similarity = least / (2 * size + size / 2 - least)
            factors = hash_factors(ceil(log(MISS) / log(1 - similarity)))
            minima = np.array([(self.sets[i][None, :] * factors[:, None]).min(axis=1) for i in members])
            # Each hash function has a sorted list of minima with their items.
            order = np.argsort(minima, axis=0, kind="stable")
            self.partitions.append((size, factors, np.take_along_axis(minima, order, 0).T.copy(), members[order].T.copy()))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float]]:
        """(text, item, share found) for every item that a text contains."""
        flat, counts = shingles(*word_hashes(texts), self.words)
        ends = np.cumsum(counts)
        found = [np.empty((0, 2), np.int64)]
        for size, factors, minima, members in self.partitions:
            parts = -(-counts // size)
            owner = np.repeat(np.arange(len(texts)), parts)
            if not len(owner):
                continue
            number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(ends - counts, parts) + number * size
            # A window is two neighbouring parts of one text.
            paired = np.flatnonzero(owner[1:] == owner[:-1])
            for factor, lowest, owners in zip(factors, minima, members):
                least = np.minimum.reduceat(flat * factor, starts)
                least[paired] = np.minimum(least[paired], least[paired + 1])
                low = np.searchsorted(lowest, least, "left")
                hits = np.flatnonzero(lowest[np.minimum(low, len(lowest) - 1)] == least)
                times = np.searchsorted(lowest, least[hits], "right") - low[hits]
                at = np.repeat(low[hits], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                found.append(np.stack([np.repeat(owner[hits], times), owners[at]], axis=1))
        text, whole = -1, flat
        for i, item in np.unique(np.concatenate(found), axis=0):
            if i != text:
                text, whole = i, np.unique(flat[ends[i] - counts[i] : ends[i]])
            wanted = self.sets[item]
            inside = np.count_nonzero(whole[np.minimum(np.searchsorted(whole, wanted), len(whole) - 1)] == wanted)
            if 100 * inside >= self.percent * len(wanted):
                yield int(i), self.names[item], inside / len(wanted)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents that contain benchmark items.

    Returns (document id, item id, ``containment``) for every item of which
    the document holds at least ``percent`` percent of the distinct shingles
    of ``words`` words.  An item with fewer words is one shingle, which only
    an equal text contains.  Clean documents have no row.

    NULL, empty and blank texts contain nothing and are contained nowhere;
    items without an id are skipped.  Repeated items or documents give
    repeated rows.  Items are read in blocks of ITEMS, so what is broadcast
    has a fixed bound however large the benchmark is.
    """
    session = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = items.schema[item_column].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, containment double"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    rows = items.select(item_column, text_column).toLocalIterator()
    found = session.createDataFrame([], schema)
    while block := [tuple(row) for row in islice(rows, ITEMS)]:
        index = session.sparkContext.broadcast(ItemIndex(block, words, percent))
        found = found.union(texts.mapInArrow(_searcher(index), schema))
    return found.toDF(id_column, item_column, "containment")


def _searcher(index: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [
                (part.start + i, item, share) for part in slices(texts) for i, item, share in index.value.search(texts[part])
            ]
            if found:
                rows, items, shares = zip(*found)
                ids = batch.column("id").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(items), pa.array(shares, pa.float64())], ["id", "item", "containment"])

    return search
