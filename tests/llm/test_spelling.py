"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from hackney.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    forms, neighbours = {}, {}
    for word, n in counts.items():
        found = [w for w in counts if abs(len(w) - len(word)) < 2 and near(word, w)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        neighbours[word] = len(found)

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, neighbours[w], counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block", [spelling.BLOCK, 16])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    counts = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))): rng.randrange(1, 60) for _ in range(900)}
    for _ in range(30):
        # Long words, around the length from which they are verified one by one.
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(38, 46)))
        i = rng.randrange(len(word))
        counts |= {word: 5, word[:i] + word[i + 1 :]: 20, word[:i] + "z" + word[i + 1 :]: 3, word[:i] + "x" + word[i:]: 11}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == plain(counts)


def test_counts_and_odd_words(spark, odd_docs):
    docs = spark.createDataFrame([("Été ÉTÉ naïve×x", 1), (None, 2), ("", 3), ("NAÏVE×X a-b a", 4)], "text string, word int")
    counts = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert counts == {"Été": 1, "ÉtÉ": 1, "naïve×x": 1, "naÏve×x": 1, "a": 2, "b": 1}
    words = spark.createDataFrame([(None, 3), ("", 4), ("a", 5), ("b", None), ("a" * 200_000, 9)], "word string, n long")
    assert spelling.spelling_variants(words).count() == 3
    assert spelling.spelling_variants(words.limit(0)).count() == 0
    assert spelling.word_counts(odd_docs.limit(0)).count() == 0
