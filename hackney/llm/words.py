"""Words and shingles of many texts at once, as arrays of 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pandas.util import hash_array

#: Odd 64-bit factors that tell the places in a shingle apart.
_PLACES = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(texts: list[str | None], characters: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of the texts, each of about so many characters.

    A longer text has a slice of its own, so one slice bounds what is held.
    """
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= characters:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    words = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = list(chain.from_iterable(words))
    return hash_array(flat, categorize=False), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and their number per text.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    n = len(hashes)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for place in range(min(size, n)):
        part = hashes[place:] * _PLACES[place]
        total[: n - place] += np.where(left[: n - place] > place, part, np.uint64(0))
    starts = ends - counts
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[starts[short]] = True
    return mix(total[keep]), np.where(short, 1, np.maximum(counts - size + 1, 0))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for part in slices(texts):
        flat, counts = shingles(*word_hashes(texts[part]), size)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            yield np.unique(flat[start:end])


def min_hashes(shingle_set: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One minimum per factor, over the set re-hashed with it."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_set), 1024):
        block = shingle_set[start : start + 1024]
        np.minimum(least, (block[None, :] * factors[:, None]).min(axis=1), out=least)
    return least


def hash_factors(number: int, seed: int = 5) -> np.ndarray:
    """Odd 64-bit factors, each of which orders hashes in its own way."""
    return np.random.default_rng(seed).integers(1, 2**63, number, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
