"""Groups of spelling variants: words that differ by one character.

Every word is a vector of letter counts.  One inserted or deleted character
changes it by a squared distance of one, one replaced character by at most
two.  Blocks of words of equal or neighbouring lengths are compared by Gram
matrices: one NumPy product gives all squared distances between two blocks, and
the few pairs at most two apart are verified on their characters.

Words one edit apart also share their first or their last half, so only words
with a half in common are put into the same blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.words import slices
from hackney.session import shared_dir

#: Runs of letters; A-Z are put in lower case.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words in a block; of a larger group, every two blocks meet in a place of their own.
BLOCK = 2048
#: Distinct words that a task counts before it hands them on.
_COUNTED = 200_000
#: Letters are counted in so many places; letters that share one only let more pairs through to the exact check.
_PLACES = 32
#: Words up to this length are verified many at once, longer ones each on its own.
_SHORT = 40
_COLUMNS = "word string, n_near long, form string, form_n long"


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each word (word, n) occurs in all texts; a NULL text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in slices(texts, 1 << 20):
                # bytes.lower() knows ASCII letters only.
                joined = "\n".join(text or "" for text in texts[part]).encode("utf-8", "surrogatepass").lower()
                found.update(WORD.findall(joined.decode("utf-8", "surrogatepass")))
                if len(found) >= _COUNTED:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Near words, usual form and root of each word in ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other.  A word's ``form`` is its near word with the largest ``n``, of equal ones
    the first in code-point order, if that is at least ``ratio`` times its own (2 or more);
    else it is NULL.  ``root`` is where following the forms ends: the word itself if it
    has none.  Also returns ``n``, ``n_near``, the number of near words, and ``form_n``.

    ``words`` has each word once.  NULL and empty words are left out.
    """
    shared_dir(words.sparkSession)
    words = words.where(F.length("word") > 0).select("word", F.col("n").cast("long").alias("n")).checkpoint()
    size = F.length("word")
    halves = F.array(*(_half(size - less, front, less) for less in (0, 1) for front in (True, False)))
    keyed = words.select("word", "n", F.explode(halves).alias("half")).select("word", "n", "half.*")
    groups = keyed.groupBy("length", "front", "half").agg(F.count("*").alias("size"), F.min("longer").alias("least")).where(
        "size > 1 AND least = 0"
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = (
        keyed.join(groups.withColumn("blocks", blocks).drop("size", "least"), ["length", "front", "half"])
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select(
            # Two hashes of a place, as one alone could be that of two places in a very large vocabulary.
            *(F.xxhash64("length", "front", "half", "low", "high", F.lit(seed)).alias(f"place{seed}") for seed in (0, 1)),
            *("front", "longer", (F.col("block") == F.col("low")).alias("is_low"), (F.col("low") == F.col("high")).alias("alone")),
            *("word", "n"),
        )
    )
    near = (
        met.repartition("place0")
        .sortWithinPartitions("place0", "place1")
        .mapInPandas(_near, _COLUMNS)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _half(length: Column, front: bool, less: int) -> Column:
    """A half of a word, cut as for a word of ``length`` characters that is one edit away."""
    first = F.floor(length / 2).cast("int")
    half = F.substr("word", F.lit(1), first) if front else F.substr("word", F.length("word") - (length - first) + 1, length - first)
    return F.struct(length.alias("length"), F.lit(front).alias("front"), half.alias("half"), F.lit(less).alias("longer"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following (word, root) ends; each round doubles the steps taken."""
    forms = forms.checkpoint()
    while True:
        beyond = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        forms = moved.drop("next")
        if moved.where("next IS NOT NULL").isEmpty():
            return forms


def _near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The near words of each word in its place, and the most frequent of them."""
    held = None
    for frame in chain(frames, [None]):
        if frame is None:
            whole, held = held, None
        elif len(frame):
            # The last place may go on in the next frame.
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = np.flatnonzero(_changes(rows))[-1]
            whole, held = rows.iloc[:last], rows.iloc[last:]
        else:
            continue
        if whole is not None and len(whole) > 1:
            yield _near_words(whole.reset_index(drop=True))


def _changes(rows: pd.DataFrame) -> np.ndarray:
    """Which rows begin a new place."""
    places = rows[["place0", "place1"]].to_numpy()
    return np.concatenate(([True], (places[1:] != places[:-1]).any(axis=1)))


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    front, longer, is_low, alone = (rows[c].to_numpy().astype(bool) for c in ("front", "longer", "is_low", "alone"))
    counts = letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    edges = np.append(np.flatnonzero(_changes(rows)), len(rows))
    pairs = []
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start < 2:
            continue
        at = np.arange(start, end)
        short = ~longer[start:end]
        blocks = [(short, ~short), (short, short)]
        if not alone[start]:
            low = is_low[start:end]
            blocks = [(short & low, ~short & ~low), (short & ~low, ~short & low), (short & low, short & ~low)]
        for k, (one, two) in enumerate(blocks):
            one, two = at[one], at[two]
            if len(one) and len(two):
                distances = squares[one, None] + squares[two] - 2 * (counts[one] @ counts[two].T)
                i, j = np.nonzero(distances < 2.5)
                found = np.stack([one[i], two[j]])
                # Within a block, each pair of equally long words comes twice.
                pairs.append(found[:, found[0] < found[1]] if alone[start] and k == 1 else found)
    if not pairs:
        return pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})
    one, two = np.concatenate(pairs, axis=1)
    good = one_edit(words, one, two, front[one])
    one, two = one[good], two[good]
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words)] = np.arange(len(words))
    at, to = np.concatenate([one, two]), np.concatenate([two, one])
    order = np.lexsort((rank[to], -n[to], at))
    at, to = at[order], to[order]
    own, first, near = np.unique(at, return_index=True, return_counts=True)
    return pd.DataFrame({"word": words[own], "n_near": near, "form": words[to[first]], "form_n": n[to[first]]})


def _letters(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in order, and the length of each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.fromiter(map(len, words), np.int64, len(words))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One row of letter counts for each word."""
    codes, sizes = _letters(words)
    places = np.repeat(np.arange(len(words)), sizes) * _PLACES + codes % _PLACES
    return np.bincount(places, minlength=len(words) * _PLACES).reshape(-1, _PLACES).astype(np.float32)


def one_edit(words: np.ndarray, one: np.ndarray, two: np.ndarray, front: np.ndarray) -> np.ndarray:
    """Which pairs of different words are one edit apart; word ``two`` is as long as word ``one`` or one longer.

    Where ``front`` is false, pairs that share their first half are left out: they meet in the place of that half.
    """
    codes, sizes = _letters(words)
    short = sizes <= _SHORT
    table = np.zeros((len(words), _SHORT + 2), np.uint32)
    row = np.repeat(np.arange(len(words)), sizes)
    column = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[row[short[row]], column[short[row]]] = codes[short[row]]

    size, ahead = sizes[one], sizes[two] - sizes[one]
    good = np.zeros(len(one), bool)
    for start in range(0, len(one), 1 << 15):
        part = slice(start, start + (1 << 15))
        a, b, more = table[one[part]], table[two[part]], ahead[part]
        # Equal characters from the front, and behind the edit up to the end.
        head = np.minimum((a != b).argmax(axis=1), size[part])
        shifted = np.where(more[:, None] == 1, np.roll(b, -1, axis=1), b)
        differs = (a != shifted) & (np.arange(a.shape[1]) >= (head + 1 - more)[:, None])
        good[part] = ~differs[:, : _SHORT + 1].any(axis=1) & (front[part] | (head < size[part] // 2))
    for i in np.flatnonzero(~(short[one] & short[two])):
        a, b = words[one[i]], words[two[i]]
        head = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        good[i] = a[head + 1 - ahead[i] :] == b[head + 1 :] and (front[i] or head < len(a) // 2)
    return good
