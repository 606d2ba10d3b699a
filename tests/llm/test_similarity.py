import random

import numpy as np
import pytest

from hackney.llm import ngram_join
from hackney.llm.components import components
from hackney.llm.ngram_join import ngram_components, similar_sets
from tests.llm.reference import classes


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_classes_equal_those_of_all_pairs(small_docs, words, percent):
    docs = small_docs.where("n_chars < 6000")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert found(ngram_components(docs, words, percent)) == classes(texts, words, percent)


def edited_copies(number, length=200, seed=1):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    texts = {}
    for i in range(number):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(text)
    return texts


@pytest.mark.parametrize("piece", [ngram_join.PIECE, 3000])
def test_large_groups_of_near_copies(spark, monkeypatch, piece):
    monkeypatch.setattr(ngram_join, "PIECE", piece)
    texts = edited_copies(150)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(ngram_components(docs)) == classes(texts, 3, 90)


def test_odd_rows(odd_docs):
    got = found(ngram_components(odd_docs))
    assert got[0] == got[1][:1] + (0,) == (0, 0)
    assert got[2] == (0, 2)
    assert got[3] == (1, 3) and got[4] == (1, 3)
    assert len(got) == odd_docs.count()


def test_missing_and_repeated_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "x y z"), (7, "A B C D")]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_connects_like_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 40, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[: 300 - k], rng.integers(0, 1 << 40, k, dtype=np.uint64)])) for k in rng.integers(0, 25, 60)]

    def joined(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return [root.index(r) for r in root]

    every = [
        (i, j)
        for i in range(60)
        for j in range(i)
        if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 90 * (len(sets[i]) + len(sets[j]) - n)
    ]
    assert joined(similar_sets(sets, 90)) == joined(every)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
