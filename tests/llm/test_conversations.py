"""Repaired conversations against a plain cheapest-path search.  All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from hackney.llm import conversations
from hackney.llm.conversations import CUT_OFF, NEXT, ROLES


def cheapest(turns, faults):
    """(cost, audit, repaired lines), by the order of cost and audit."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, lines
        given = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, given, (*lines, f"{ROLES[given]}:")))
        if i < len(turns):
            (role, text), more = turns[i], CUT_OFF * (faults[i] == "t")
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, lines))
            if faults[i] in "-t":
                if role and role[0] in NEXT[state]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, given, (*lines, f"{ROLES[given]}:{text}")))


def faults_of(turns):
    found, seen = "", set()
    for turn in turns:
        text = turn[1].rstrip(" \t\n\r\x0b\x0c")
        found += "b" if not text else "d" if turn in seen else "-" if text[-1] in ".!?" else "t"
        seen.add(turn)
    return found


@pytest.mark.parametrize("held", [conversations._HELD, 2])
def test_repairs_equal_the_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(conversations, "_HELD", held)
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "", " \n", *(f"Line {i}?" for i in range(200))]
    chats = {i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(150)}
    chats[150] = [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(700)]
    chats[151] = [("user", "")] * 90
    rows = [(i, turn, *x) for i, chat in chats.items() for turn, x in enumerate(chat)]
    audits, turns = conversations.repair(
        conversations.mark_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    )
    audits = {r["conv_id"]: r for r in audits.collect()}
    digests = {r["conv_id"]: r["digest"] for r in conversations.text_digests(turns).collect()}
    for i, chat in chats.items():
        cost, audit, lines = cheapest(chat, faults_of(chat))
        assert (audits[i]["cost"], audits[i]["audit"]) == (cost, audit)
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(1, None, None, None, 0), (1, None, "user", "Hi.", 0), (1, None, "user", "Hi.", 0), (2, 5, "assistant", "x" * 300_000 + ".", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int")
    marked = conversations.mark_faults(table)
    assert sorted((r["conv_id"], r["fault"]) for r in marked.collect()) == [(1, "-"), (1, "b"), (1, "d"), (2, "-")]
    audits, turns = conversations.repair(marked)
    assert {(r["conv_id"], r["cost"], r["audit"]) for r in audits.collect()} == {(1, 8, "DKDI"), (2, 2, "IK")}
    assert turns.count() == 4
    audits, turns = conversations.repair(conversations.mark_faults(table.limit(0)))
    assert audits.count() == turns.count() == 0
