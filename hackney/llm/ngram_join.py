"""Join of documents whose word n-gram sets have a high Jaccard similarity.

Documents are first collected into buckets of probably similar ones, by
min-hash keys.  Inside a bucket the join keeps a token-group matrix: similar
documents stand in groups, and a row of the matrix is the union of one group's
shingles.  The overlap of a document with that row bounds its overlap with
every member, so only groups whose bound meets the threshold are opened and
compared exactly.  The links found connect documents to classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.components import components
from hackney.llm.words import hash_factors, min_hashes, mix, shingle_sets
from hackney.session import shared_dir

#: Min-hashes that make up one bucket key.
KEY_ROWS = 4
#: Chance that a pair right at the threshold shares no bucket.
MISS = 1e-9
#: Members of a group in the token-group matrix.
GROUP = 16
#: Shingles of the documents compared in one piece of a bucket.
PIECE = 1 << 20
#: Ids that are sent to every task; more are joined by key.
SENT = 2_000_000


def ngram_components(
    docs: DataFrame, words: int = 3, percent: int = 90, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Classes of documents linked by similar sets of word n-grams.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their
    distinct shingles of ``words`` words.  Returns one row per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links, itself included.  Other columns are ignored.

    A NULL, empty or blank text has no shingles and is alone in its class.
    Rows that repeat an id count as one document.  A row without an id takes
    the class of documents with the same shingles, or NULL.
    """
    shared_dir(docs.sparkSession)
    # Digests of 16 bytes can stand for ids as well as numbers.
    kind = "binary" if dict(docs.dtypes)[id_column] == "binary" else "long"
    docs = docs.select(F.col(id_column).cast(kind).alias("id"), F.col(text_column).alias("text"))
    bands = ceil(log(MISS) / log(1 - (percent / 100) ** KEY_ROWS))
    sketches = docs.mapInArrow(
        lambda batches: _sketch(batches, words, bands), f"id {kind}, n_shingles long, digest binary, keys array<long>"
    ).checkpoint()

    # Texts with equal sets are one node, named by the smallest id.
    same = (
        sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node"))
    )
    nodes = sketches.join(same.select("digest", F.col("node").alias("id")), ["digest", "id"], "left_semi")
    keyed = nodes.select(F.col("id").alias("node"), "n_shingles", F.explode("keys").alias("key")).distinct()
    links = _links(keyed, docs, words, percent)

    classes = same.join(components(links), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return sketches.join(classes, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _links(keyed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar nodes of each bucket."""
    buckets = (
        keyed.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .where("size > 1")
    )
    # Copies share most of their keys: of buckets with the same members one is enough.
    buckets = buckets.groupBy("members", "size", "shingles").agg(F.min("key").alias("key"))
    # A large bucket is cut into pieces, and every two pieces meet in one place.
    pieces = F.ceil(F.col("shingles") / PIECE).cast("int")
    placed = (
        keyed.select("key", "node")
        .join(buckets.select("key", pieces.alias("pieces")), "key")
        .withColumn("piece", F.pmod(F.xxhash64("node", F.lit(3)), "pieces").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("node", "key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
        .checkpoint()
    )
    # Only documents in buckets are compared; where they are few, the others are left out before texts are moved.
    compared = placed.select(F.col("node").alias("id")).distinct()
    if compared.count() <= SENT:
        docs = docs.join(F.broadcast(compared), "id", "left_semi")
    kind = docs.schema["id"].dataType.simpleString()
    return (
        placed.join(docs.withColumnRenamed("id", "node"), "node")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInPandas(lambda frames: _link_buckets(frames, words, percent), f"a {kind}, b {kind}")
        .distinct()
    )


def _sketch(batches: Iterator[pa.RecordBatch], words: int, bands: int) -> Iterator[pa.RecordBatch]:
    """The set size, a digest of the set and the bucket keys of each text."""
    factors = hash_factors(bands * KEY_ROWS)
    places = hash_factors(KEY_ROWS, seed=6)
    for batch in batches:
        sizes, digests, keys = [], [], []
        for found in shingle_sets(batch.column("text").to_pylist(), words):
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            if len(found):
                rows = min_hashes(found, factors).reshape(bands, KEY_ROWS)
                keys.append(mix((mix(rows) * places).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64))
            else:
                keys.append(np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "keys"],
        )


def _link_buckets(frames: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    for bucket in _runs(frames, ["key", "low", "high"]):
        nodes = bucket["node"].to_numpy()
        pairs = similar_sets(list(shingle_sets(bucket["text"].tolist(), words)), percent)
        yield pd.DataFrame({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})


def _runs(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from frames that are sorted by it."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[columns].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if held and (held[-1][columns].to_numpy()[-1] != keys[0]).any():
            yield pd.concat(held)
            held = []
        edges = [0, *cuts, len(frame)]
        for start, end in zip(edges[:-2], edges[1:-1]):
            yield pd.concat([*held, frame.iloc[start:end]])
            held = []
        held.append(frame.iloc[edges[-2] :])
    if held:
        yield pd.concat(held)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of positions that connect all sets similar enough to link.

    Sets go from small to large through the token-group matrix.  Pairs that
    earlier pairs already connect are not compared.
    """
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: len(sets[i]))
    if len(order) < 2:
        return np.empty((0, 2), np.int64)
    sizes = np.array([len(sets[i]) for i in order])
    tokens, codes, times = np.unique(
        np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True
    )
    # What a single set holds adds to no overlap.
    shared = times > 1
    column = np.cumsum(shared) - 1
    kept = shared[codes]
    owner = np.repeat(np.arange(len(order)), sizes)[kept]
    codes = column[codes[kept]]
    starts = np.searchsorted(owner, np.arange(len(order) + 1))

    unions = np.zeros((-(-len(order) // GROUP), int(shared.sum())), bool)
    root = np.arange(len(order))
    pairs = []
    inside = np.zeros(unions.shape[1], np.int64)
    for i in range(len(order)):
        own = codes[starts[i] : starts[i + 1]]
        first = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
        if first < i and len(own):
            low = first // GROUP
            bound = np.count_nonzero(unions[low : i // GROUP + 1, own], axis=1)
            inside[own] = 1
            for group in low + np.flatnonzero(100 * bound >= percent * sizes[i]):
                members = np.arange(max(first, group * GROUP), min(i, (group + 1) * GROUP))
                if not len(members) or (root[members] == root[i]).all():
                    continue
                at = starts[members[0]]
                sums = np.concatenate(([0], np.cumsum(inside[codes[at : starts[members[-1] + 1]]])))
                overlap = sums[starts[members + 1] - at] - sums[starts[members] - at]
                for j in members[100 * overlap >= percent * (sizes[members] + sizes[i] - overlap)]:
                    if root[j] != root[i]:
                        pairs.append((order[j], order[i]))
                        root[root == root[i]] = root[j]
            inside[own] = 0
        unions[i // GROUP, own] = True
    return np.array(pairs, np.int64).reshape(-1, 2)
