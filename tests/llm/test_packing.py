"""Packed sequences against the tokenizer library and the shares they must hold."""

import os
from collections import defaultdict

import numpy as np
import pytest

from hackney.llm.packing import Rounds, pack
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="session")
def vocabulary(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


def packed(docs, vocabulary, **options):
    """The rows, after a check that sequences and documents have neither gaps nor overlaps."""
    rows = pack(docs, vocabulary, **options).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["length"] > 0 and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append(r)
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]]
    sizes = [sum(n for _, n in sequences[i]) for i in range(len(sequences))]
    length = options.get("length", 4096)
    full = sizes.count(length)
    assert sizes[:full] == [length] * full and all(n & (n - 1) == 0 for n in sizes[full:])
    ids = {}
    for doc, pieces in texts.items():
        pieces.sort(key=lambda r: r["start"])
        ids[doc] = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        assert {r["doc_tokens"] for r in pieces} == {len(ids[doc])}
    return rows, ids


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_ids_equal_the_library(table, request, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    docs = request.getfixturevalue(table)
    _, ids = packed(docs, vocabulary, length=64 if table == "odd_docs" else 4096)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}


def test_every_sequence_has_the_mixture(spark, vocabulary):
    rows = [(i, "word " * (5 + i % 40), "abcd"[min(i % 9, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces, _ = packed(docs, vocabulary, length=1024)
    sources = {i: s for i, _, s in rows}
    held = defaultdict(lambda: defaultdict(int))
    total = defaultdict(int)
    for r in pieces:
        held[r["sequence_id"]][sources[r["doc_id"]]] += r["length"]
        total[sources[r["doc_id"]]] += r["length"]
    tokens = sum(total.values())
    for i in range(tokens // 1024 - 1):
        for source, n in total.items():
            assert abs(held[i][source] - 1024 * n / tokens) <= 4


def test_many_sources_and_long_documents(spark, vocabulary):
    rows = [(i, "word " * (9000 if i == 7 else 3), f"s{i}") for i in range(500)] + [(500, None, None), (501, "", "s1")]
    _, ids = packed(spark.createDataFrame(rows, "doc_id long, text string, source string"), vocabulary)
    assert {i: len(x) for i, x in ids.items()} == {i: len((t or "").split()) + 1 for i, t, _ in rows}


def test_an_empty_table_and_clashing_names(spark, vocabulary, odd_docs):
    assert pack(odd_docs.limit(0), vocabulary).count() == 0
    names = ("part", "before", "queue", "number", "place", "ids")
    docs = odd_docs.selectExpr("*", *(f"'x' AS {n}" for n in names))
    assert pack(docs, vocabulary).select("doc_id").distinct().count() == len(ODD_TEXTS)


def test_queues_give_whole_tokens_and_never_take_back():
    totals = [5_000_000, 3, 1_999_999, 70_001, 1]
    rounds = Rounds(totals, 4096)
    given = rounds.given(np.arange(rounds.mixed + 1))
    assert (np.diff(given, axis=0) >= 0).all()
    assert (given.sum(axis=1) == 4096 * np.arange(rounds.mixed + 1)).all()
    assert (rounds.served <= totals).all()
