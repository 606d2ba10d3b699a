"""Removal of lines that repeat an earlier line, but for one word.

Two lines are one edit apart when one word is changed, added or removed.  Then
deleting one word from one or both of them gives equal variants.  Lines emit
their variants as hashed keys, equal keys meet, each meeting is verified on
the words themselves, and the earliest line of the corpus stays.

No list of pairs grows with the copies of a line: equal lines are one row, and
all lines of a key are paired with its earliest line only.  Lines one edit
apart also have an equal first or last half, so a line that shares neither
with another emits no variants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.session import shared_dir

#: White space within a line, other than the space.
OTHER_GAP = r"[\t\x0B-\r]"


def duplicate_lines(
    docs: DataFrame, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus.

    Returns one row per document with such lines: the id and ``repeated``,
    the sorted positions (from 0) of the lines to remove.  A line repeats an earlier one, by
    document id and position, when their words are equal, or when they are one
    edit apart and both have ``min_words`` words or more: in shorter lines one
    word carries too much of the meaning.  White space does not count.

    Lines without a word are left alone; so are NULL texts and rows without an id.  Rows
    that repeat an id count as one document.
    """
    shared_dir(docs.sparkSession)
    named = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = named.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    # The generator gives words as hashes, so the filter on their number cuts no line again.
    hashes = F.transform(F.split("text", "\n"), lambda line: F.transform(_words(line), lambda w: F.xxhash64(w)))
    keyed = (
        named.select("id", F.posexplode(hashes).alias("at", "words"))
        .where(F.size("words") > 0)
        .select("id", "at", F.xxhash64("words").alias("key"), *_halves(F.col("words"), min_words))
        .checkpoint()
    )
    distinct = (
        keyed.groupBy("key").agg(F.min(F.struct("id", "at", "first", "last", "first_less", "last_less")).alias("line"))
    ).select("key", "line.*").checkpoint()

    near = _near_keys(distinct.where(F.col("first").isNotNull()), lines)
    kept = distinct.join(near, "key", "left_anti").select("key", F.struct("id", "at").alias("kept"))
    # A key without a kept line has an earlier near copy: all its lines go.
    return (
        keyed.select("id", "at", "key")
        .join(kept, "key", "left")
        .where(F.col("kept").isNull() | (F.struct("id", "at") != F.col("kept")))
        .groupBy(F.col("id").alias(id_column))
        .agg(F.array_sort(F.collect_set("at")).alias("repeated"))
    )


def remove_lines(docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines that ``duplicate_lines`` lists."""
    found = repeated.select(id_column, F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_repeated").isNull(), F.col(text_column)).otherwise(F.concat_ws("\n", kept))
    return docs.join(found, id_column, "left").withColumn(text_column, text).drop("_repeated")


def _words(line: Column) -> Column:
    # With spaces alone, lines are cut at a plain character, which is faster than at a pattern.
    spaced = F.when(line.rlike(OTHER_GAP), F.regexp_replace(line, OTHER_GAP, " ")).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def _halves(words: Column, min_words: int) -> list[Column]:
    """Keys of the first and last half, as the shorter and as the longer line of a pair.

    NULL for lines under ``min_words`` words, which only equal lines repeat.
    """
    size = F.size(words)
    columns = []
    for suffix, length in (("", size), ("_less", size - 1)):
        half = F.floor(length / 2).cast("int")
        rest = length - half
        first = F.xxhash64(length, F.lit("first"), F.slice(words, 1, half))
        last = F.xxhash64(length, F.lit("last"), F.slice(words, size - rest + 1, rest))
        columns.append(F.when(size >= min_words, first).alias(f"first{suffix}"))
        columns.append(F.when(size >= min_words, last).alias(f"last{suffix}"))
    return columns


def _near_keys(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys of the distinct lines that have an earlier line one edit away."""
    halves = F.array(
        *(F.struct(F.col(name).alias("half"), F.lit(name[:5] == "first").alias("front")) for name in _HALVES)
    )
    blocks = distinct.select("key", "id", "at", F.explode(halves).alias("block")).select("key", "id", "at", "block.*")
    crowded = blocks.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b")
    # With an equal first half the edit lies in the last one, and the other way round.
    open_lines = (
        blocks.join(crowded.select("half"), "half")
        .groupBy("id", "at", "key")
        .agg(F.max("front").alias("back_open"), F.min("front").alias("front_shut"))
    )
    # Lines are stored and travel as text; as arrays of words they take twice the room.
    texts = lines.join(open_lines, ["id", "at"]).checkpoint()

    size = F.size("words")
    first = F.when(F.col("front_shut"), F.floor((size - 1) / 2) + 1).otherwise(1).cast("int")
    last = F.when(F.col("back_open"), size).otherwise(F.floor(size / 2) + 1).cast("int")
    # A line's hash is the XOR of its words' hashes with their places.  Running
    # sums give that of every variant at once: words before the gap keep their place, words after it move up by one.
    sums = F.struct(
        _running_xor(F.transform("words", lambda w, i: F.xxhash64(w, i))).alias("kept"),
        _running_xor(F.transform("words", lambda w, i: F.xxhash64(w, i - 1))).alias("moved"),
    )

    def without(s: Column, gap: Column) -> Column:
        return F.get(s["kept"], gap - 1).bitwiseXOR(F.get(s["moved"], gap)).bitwiseXOR(F.element_at(s["moved"], -1))

    summed = (
        texts.select("key", "id", "at", "front_shut", "back_open", _words(F.col("line")).alias("words"))
        .select(
            "key",
            F.struct("id", "at").alias("line"),
            first.alias("first"),
            _once(
                sums,
                lambda s: F.struct(
                    F.element_at(s["kept"], -1).alias("whole"),
                    F.transform(F.sequence(first, last), lambda gap: without(s, gap)).alias("variants"),
                ),
            ).alias("hashes"),
        )
        .checkpoint()
    )
    variants = summed.select("key", "line", "first", F.posexplode("hashes.variants").alias("place", "variant")).select(
        "key", "line", (F.col("first") + F.col("place")).alias("gap"), "variant"
    )
    # Changed word: the same variant with the gap at the same place.
    heads = (
        variants.groupBy("variant", "gap")
        .agg(F.min(F.struct("line", "key")).alias("head"), F.count("*").alias("n"))
        .where("n > 1")
    )
    changed = variants.join(heads, ["variant", "gap"]).select("key", F.col("head.key").alias("earlier"), "gap", "line", F.col("head.line").alias("before"))
    # Added word: the variant is the other line itself, and either may be the earlier one.
    whole = summed.select(
        F.col("hashes.whole").alias("variant"), F.col("key").alias("other"), F.col("line").alias("other_line")
    )
    added = variants.join(whole, "variant")
    longer = added.select("key", F.col("other").alias("earlier"), "gap", "line", F.col("other_line").alias("before"))
    first = added.groupBy("other").agg(F.min(F.struct("line", "key", "gap", "other_line")).alias("x"))
    shorter = first.select(
        F.col("other").alias("key"), F.col("x.key").alias("earlier"), "x.gap", F.col("x.other_line").alias("line"), F.col("x.line").alias("before")
    )
    pairs = changed.union(longer).union(shorter).where("before < line").select("key", "earlier", "gap").distinct()

    words = F.struct(_words(F.col("line")).alias("new"), _words(F.col("old")).alias("old"))
    return (
        pairs.join(texts.select("key", "line"), "key")
        .join(texts.select(F.col("key").alias("earlier"), F.col("line").alias("old")), "earlier")
        .where(_once(words, lambda w: _one_edit(w["new"], w["old"], F.col("gap"))))
        .select("key")
        .distinct()
    )


_HALVES = ("first", "last", "first_less", "last_less")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _rest(words: Column, gap: Column) -> Column:
    return F.concat(F.slice(words, 1, gap - 1), F.slice(words, gap + 1, F.size(words)))


def _running_xor(values: Column) -> Column:
    """The XOR of the first 0, 1, 2 and so on of the values."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(values, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1).bitwiseXOR(x))))


def _one_edit(a: Column, b: Column, gap: Column) -> Column:
    """Whether two lines are equal but for one word at ``gap``."""
    return (
        F.when(F.size(a) == F.size(b), _rest(a, gap) == _rest(b, gap))
        .when(F.size(a) > F.size(b), _rest(a, gap) == b)
        .otherwise(a == _rest(b, gap))
    )
