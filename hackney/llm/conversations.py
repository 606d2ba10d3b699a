"""Repair of conversations whose turns are out of order, missing or broken.

A sound conversation has an optional system turn and then user and assistant
turns in alternation.  The cheapest edits that make one sound are found by
iterative-deepening A*: a depth-first search tries the edits in ASCII order of
their letters under a cost bound, and the bound grows until a path is accepted.
A table of failed states keeps what no bound so far could finish, so no state is
searched twice with as much left to spend.  The first path accepted is the
cheapest, and of equally cheap ones the first in ASCII order.

Long conversations are searched in stretches of bounded length, once for each
state in which a stretch can begin and end, and the stretches' answers are
joined.  So a conversation of any length is searched by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.session import shared_dir

#: Costs of the edits, by letter: delete, insert, keep, give another role.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: A turn that was cut off costs this much unless it is deleted.
CUT_OFF = 1
#: The last role of what stands so far, "" for nothing: the roles that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Where a conversation may end.
FINAL = ("", "a")
#: log2 of the turns in a stretch.
_STRETCH = 5
#: Stretches of one conversation that are held before the settled ones go out.
_HELD = 256
_WORD = r"[^\x20\x09-\x0D]"


def mark_faults(turns: DataFrame) -> DataFrame:
    """Number all turns and name the first fault of each.

    ``turns`` has (conv_id, turn, role, text).  Adds ``at``, which orders the
    turns of a conversation by ``turn`` (NULL first), role and text, and
    ``fault``: ``b`` for a text without a word, ``d`` for a role and text that stood
    before in the conversation, ``t`` for a text whose last character other than white
    space ends no sentence, or ``-``.  A NULL text is empty, a NULL role no role.
    """
    shared_dir(turns.sparkSession)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # Sorted by range, so that a very long conversation lies in several parts; stored, so that the numbers stay.
    rows = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartitionByRange("conv_id", "turn", "role", "text")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id())
        .checkpoint()
    )
    same = ["conv_id", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)]
    first = rows.groupBy(*same).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (
        F.when(~F.col("text").rlike(_WORD), "b")
        .when(F.col("is_first").isNull(), "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    return rows.join(first, "at", "left").withColumn("fault", fault).drop("is_first")


def repair(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation of ``mark_faults``.

    Returns two tables.  One has a row per conversation: conv_id, ``cost``,
    ``audit``, the letters of its edits in order, and ``illegal``, the neighbouring
    turns whose roles can't follow each other.  The other has the repaired turns
    (conv_id, place, role, text) in the order of ``place``.

    Turns without a word and repeated ones are deleted.  An inserted turn has no text.
    """
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    stretches = (
        marked.groupBy("conv_id", F.shiftright("at", _STRETCH).alias("stretch"))
        .agg(F.array_sort(F.collect_list(F.struct("at", initial.alias("role"), "fault"))).alias("turns"))
        .select(
            *("conv_id", "stretch", F.col("turns.at").alias("at")),
            *(F.array_join(f"turns.{name}", "").alias(f"{name}s") for name in ("role", "fault")),
        )
    )
    columns = "conv_id long, stretch long, at array<long>, roles string"
    chosen = (
        stretches.mapInPandas(_search_stretches, f"{columns}, costs array<int>, paths array<string>")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
        .mapInPandas(
            _join_stretches,
            "conv_id long, stretch long, cost long, edits string, illegal long, at array<long>, roles array<string>",
        )
        .checkpoint()
    )
    ordered = F.array_sort(F.collect_list(F.struct("stretch", "edits")))
    audits = chosen.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(ordered["edits"], "").alias("audit"), F.sum("illegal").alias("illegal")
    )
    left = chosen.select("conv_id", "stretch", F.posexplode(F.arrays_zip("at", F.col("roles").alias("given"))).alias("i", "turn"))
    left = left.select("conv_id", F.struct("stretch", "i").alias("place"), "turn.*")
    kept = left.join(marked.select("at", "role", "text"), "at").withColumn("role", F.coalesce("given", "role"))
    inserted = left.where("at IS NULL").select("conv_id", "place", F.col("given").alias("role"), F.lit("").alias("text"))
    return audits, kept.select("conv_id", "place", "role", "text").union(inserted)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (conv_id, digest) of the ``role:text`` lines of each conversation's repaired turns.

    Texts pass through the digest in their order and are never held together.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for frame in frames:
            done = []
            for conversation, line in zip(frame["conv_id"].tolist(), frame["line"]):
                if conversation != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "digest"])
        if state:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["conv_id", "digest"])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInPandas(digest, "conv_id long, digest string")


@lru_cache(1 << 12)
def search(roles: str, faults: str) -> tuple[list[int], list[str]]:
    """The cheapest edits of a stretch from each state to each state, and what they cost.

    Entry ``4 * i + j`` leads from the i-th to the j-th state of NEXT; a cost of -1 says that none does.
    """
    states = list(NEXT)
    size = len(roles)
    # What the faults cost at least from each turn on.
    least = [0] * (size + 1)
    for i in reversed(range(size)):
        least[i] = least[i + 1] + {"-": 0, "t": CUT_OFF}.get(faults[i], COSTS["D"])
    costs, paths = [-1] * 16, [""] * 16
    for goal in states:
        failed: dict[tuple[int, str], int] = {}

        def descend(i: int, state: str, left: int) -> str | None:
            """The first edits in ASCII order that reach the goal from turn ``i`` for ``left`` at most."""
            if least[i] > left or failed.get((i, state), -1) >= left or (goal in ("", "s") and state not in ("", goal)):
                return None
            if i == size and state == goal:
                return ""
            given = "a" if state == "u" else "u"
            options = [("I", i, given, COSTS["I"])]
            if i < size:
                options.insert(0, ("D", i + 1, state, COSTS["D"]))
                if faults[i] in "-t":
                    more = CUT_OFF if faults[i] == "t" else 0
                    if roles[i] in NEXT[state]:
                        options.append(("K", i + 1, roles[i], COSTS["K"] + more))
                    options.append(("R", i + 1, given, COSTS["R"] + more))
            for edit, then, new, cost in options:
                if cost <= left and (rest := descend(then, new, left - cost)) is not None:
                    return edit + rest
            failed[i, state] = left
            return None

        for start in states:
            # Deleting all turns and inserting two reaches any state that can be reached.
            for bound in range(least[0], COSTS["D"] * size + 2 * COSTS["I"] + 1):
                if (found := descend(0, start, bound)) is not None:
                    at = 4 * states.index(start) + states.index(goal)
                    costs[at], paths[at] = bound, found
                    break
    return costs, paths


def _search_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [search(*x) for x in zip(frame["roles"], frame["faults"])]
        yield frame.drop(columns="faults").assign(costs=[c for c, _ in found], paths=[p for _, p in found])


def _join_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each conversation with the edits of its cheapest repair."""
    names = ["conv_id", "stretch", "cost", "edits", "illegal", "at", "roles"]
    last, before, ends, held = None, "", {}, []
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            if row.conv_id != last:
                done += _edited(held, _best_end(ends))
                last, before, ends, held = row.conv_id, "", {"": (0, [None, None])}, []
            ends = _extend(ends, row.costs, row.paths)
            roles = before + row.roles
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            before = roles[-1]
            held.append((row.conv_id, row.stretch, row.roles, row.at, illegal))
            if len(held) >= _HELD:
                # What all ways have in common is settled, so a long conversation is not held as a whole.
                ways = [way for _, way in ends.values()]
                while any(way is not ways[0] for way in ways):
                    ways = [way[0] for way in ways]
                settled = _edited(held, ways[0])
                done += settled
                held = held[len(settled) :]
                ways[0][:] = [None, None]
        yield pd.DataFrame(done, columns=names)
    yield pd.DataFrame(_edited(held, _best_end(ends)), columns=names)


def _extend(ends: dict, costs: list[int], paths: list[str]) -> dict:
    """The best way to each state after one more stretch: its cost and a chain of [way before, (state before, edits, their cost)]."""
    longer: dict = {}
    for i, start in enumerate(NEXT):
        for j, goal in enumerate(NEXT):
            cost = int(costs[4 * i + j])
            if start in ends and cost >= 0:
                way = (ends[start][0] + cost, [ends[start][1], (start, paths[4 * i + j], cost)])
                if goal not in longer or _precedes(way, longer[goal]):
                    longer[goal] = way
    return longer


def _precedes(one: tuple, two: tuple) -> bool:
    """Whether a way is cheaper than another one, or as cheap and first in ASCII order."""
    if one[0] != two[0]:
        return one[0] < two[0]
    a, b, parts = one[1], two[1], []
    while a is not b:
        parts.append((a[1][1], b[1][1]))
        a, b = a[0], b[0]
    return "".join(x for x, _ in reversed(parts)) < "".join(x for _, x in reversed(parts))


def _best_end(ends: dict) -> list | None:
    ways = [ends[state] for state in FINAL if state in ends]
    return None if not ways else ways[-1][1] if _precedes(ways[-1], ways[0]) else ways[0][1]


def _edited(held: list[tuple], way: list | None) -> list[tuple]:
    """The stretches up to the end of a way, with its edits."""
    steps = []
    while way and way[1]:
        steps.append(way[1])
        way = way[0]
    done = []
    for (conversation, stretch, roles, at, illegal), (state, edits, cost) in zip(held, reversed(steps)):
        kept, given, i = [], [], 0
        for edit in edits:
            if edit != "D":
                state = roles[i] if edit == "K" else "a" if state == "u" else "u"
                kept.append(None if edit == "I" else at[i])
                given.append(None if edit == "K" else ROLES[state])
            i += edit != "I"
        done.append((conversation, stretch, cost, edits, illegal, kept, given))
    return done
