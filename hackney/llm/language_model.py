"""A word-pair language model in log-frequency Bloom filters.

Counts of word pairs are kept on a logarithmic scale.  A pair with level n is
put into a Bloom filter n times, as (pair, 1) to (pair, n), and probing with
growing numbers until one is missing gives the level back.  So a pair takes
about a byte, and its words are not stored.  Counts of single words are exact.

The model is cut into segments by hash, built in parallel and written to the
shared folder, from where every worker reads them.  A worker keeps SEGMENTS of
them in memory; a larger model is read again for each batch of texts.  The
model grows with the corpus, and the memory it takes does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.words import hash_factors, mix, slices, word_hashes
from hackney.session import fresh_dir

#: Bytes of text for each segment, and segments that a worker keeps.
SEGMENT_BYTES = 1 << 25
SEGMENTS = 32
#: Levels of a pair's count for each doubling.
LEVELS = 2
#: Bits for each entry, and places set by it: about 2 % false entries.
BITS, PLACES = 8, 5
#: Added to each count of a single word.
ADDED = 0.1
#: Occurrences of a word at which its pairs weigh as much as the single words.
TRUST = 20.0

#: The end of a text, which is also what stands before its first word.
_END = np.uint64(0x5BD1E995C2B2AE35)
_PAIR = hash_factors(2, seed=21)
_PROBES = hash_factors(PLACES, seed=22)


class Model(NamedTuple):
    """Where the segments are, the number of training tokens and of distinct ones."""

    folder: str
    segments: int
    tokens: int
    types: int


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with their ends, the pairs that lead to them, and tokens per text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts + 1)
    tokens = np.empty(len(words) + len(texts), np.uint64)
    last = np.zeros(len(tokens), bool)
    last[ends - 1] = True
    tokens[last], tokens[~last] = _END, words
    before = np.concatenate(([_END], tokens[:-1]))
    return tokens, before, counts + 1


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR[0] + mix(tokens * _PAIR[1]))


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _share(keys: np.ndarray, parts: int) -> np.ndarray:
    """Deal hashes over so many parts, in the order of the hashes."""
    return (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _places(pairs: np.ndarray, level: int | np.ndarray, bits: int) -> Iterator[np.ndarray]:
    entry = mix(pairs + np.asarray(level, np.uint64) * _PAIR[1])
    for probe in _PROBES:
        yield _share(entry * probe, bits)


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Count all words and pairs of all texts and write the model's segments.

    Words are as in ``hackney.llm.words``; each text, also a NULL or empty
    one, has one end token.
    """
    folder = fresh_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(1, ceil(size / SEGMENT_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("text").to_pylist()
            found = [_tokens(parts[part]) for part in slices(parts)]
            if not found:
                continue
            tokens = np.concatenate([t for t, _, _ in found])
            columns = [np.arange(segments, dtype=np.int32)]
            for keys in (tokens, _pairs(np.concatenate([b for _, b, _ in found]), tokens)):
                keys, times = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(_share(keys, segments), np.arange(1, segments))
                columns.append([x.tobytes() for x in np.split(keys, cuts)])
                columns.append([x.tobytes() for x in np.split(times.astype(np.uint32), cuts)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "words", "times", "pairs", "pair_times"])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def total(keys: str, times: str) -> tuple[np.ndarray, np.ndarray]:
            return _sum(
                np.frombuffer(b"".join(rows[keys]), np.uint64), np.frombuffer(b"".join(rows[times]), np.uint32).astype(np.int64)
            )

        words, times = total("words", "times")
        pairs, pair_times = total("pairs", "pair_times")
        levels = _level(pair_times)
        bits = max(64, BITS * int(levels.sum()))
        filled = np.zeros(-(-bits // 8) * 8, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in _places(pairs[levels >= level], level, bits):
                filled[place] = True
        table = pa.table({"words": words, "times": times})
        _write(f"{folder}/segment-{key[0]}", table, np.packbits(filled), bits)
        return pd.DataFrame({"tokens": [int(times.sum())], "types": [len(words)]})

    counted = texts.mapInArrow(count, "segment int, words binary, times binary, pairs binary, pair_times binary")
    built = counted.groupBy("segment").applyInPandas(build, "tokens long, types long")
    sums = built.agg(F.sum("tokens"), F.sum("types")).first()
    return Model(folder, segments if sums[0] else 0, sums[0] or 0, sums[1] or 0)


def _level(times: np.ndarray) -> np.ndarray:
    return 1 + np.floor(LEVELS * np.log2(np.maximum(times, 1)) + 1e-9).astype(np.int64)


def _write(path: str, words: pa.Table, filled: np.ndarray, bits: int) -> None:
    """One file with the words, their counts and the filter; it appears when whole."""
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    draft = f"{place}.{np.random.default_rng().integers(1 << 60)}.draft"
    arrays = [words["words"].to_numpy(), words["times"].to_numpy(), filled]
    with store.open_output_stream(draft) as out:
        out.write(np.array([len(words), bits], np.int64).tobytes())
        for array in arrays:
            out.write(array.tobytes())
    store.move(draft, place)


@lru_cache(maxsize=SEGMENTS)
def _segment(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        data = file.read_buffer()
    words, bits = map(int, np.frombuffer(data, np.int64, 2))
    return (
        np.frombuffer(data, np.uint64, words, 16),
        np.frombuffer(data, np.int64, words, 16 + 8 * words),
        np.frombuffer(data, np.uint8, offset=16 + 16 * words),
        bits,
    )


def _look_up(model: Model, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each word and the level of each pair; 0 if unseen."""
    times, levels = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.int64)
    word_home, pair_home = _share(words, model.segments), _share(pairs, model.segments)
    for number in range(model.segments):
        known, counts, filled, bits = _segment(f"{model.folder}/segment-{number}")
        at = np.flatnonzero(word_home == number)
        if len(known):
            place = np.minimum(np.searchsorted(known, words[at]), len(known) - 1)
            times[at] = np.where(known[place] == words[at], counts[place], 0)
        at = np.flatnonzero(pair_home == number)
        level = 1
        while len(at):
            held = np.ones(len(at), bool)
            for place in _places(pairs[at], level, bits):
                held &= (filled[place >> np.uint64(3)] >> (np.uint64(7) - place % np.uint64(8)).astype(np.uint8) & 1).astype(bool)
            at = at[held]
            levels[at] = level
            level += 1
    return times, levels


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model.

    Returns one row per input row: the id; ``n_tokens`` with the end token; ``n_known``, tokens
    that the training texts hold; ``train_tokens``; ``base_score`` from single
    words alone, with ADDED added to every count; and ``score``, which mixes in
    the pairs, the more the more often the word before was seen.  A NULL or
    empty text is its end token.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    unit = model.tokens + ADDED * (model.types + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = []
            for part in slices(texts, 1 << 23):
                tokens, before, counts = _tokens(texts[part])
                words, place = np.unique(tokens, return_inverse=True)
                times, levels = _look_up(model, words, _pairs(before, tokens))
                times = times[place]
                # What stands before a token is the token to the left, or an end.
                seen = np.concatenate((times[-1:], times[:-1]))
                single = (times + ADDED) / unit
                # A level stands for the middle of its counts.
                pair = np.where(levels > 0, 2.0 ** ((levels - 1) / LEVELS), 0.0)
                share = np.minimum(pair / np.maximum(seen, 1), 1.0)
                trust = seen / (seen + TRUST)
                starts = np.cumsum(counts) - counts
                rows.append(
                    [
                        counts,
                        np.add.reduceat((times > 0).astype(np.int64), starts),
                        np.add.reduceat(np.log10(single), starts),
                        np.add.reduceat(np.log10(trust * share + (1 - trust) * single), starts),
                    ]
                )
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(np.concatenate(x)) for x in zip(*rows))],
                    ["id", "n_tokens", "n_known", "base_score", "score"],
                )

    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(score, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
        .select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is in the tenth that no model learns from, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 10 == 0
