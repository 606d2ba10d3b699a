"""Search for credentials in texts.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Beyond them, two character Markov models, one of random
strings and one of ordinary identifiers, score every long string: where the
log-likelihood ratio favours the random model, the string is reported too.
Both models are tables of character pairs, learnt from labelled strings.
Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (pattern, group that must be long enough, its least length).  Kinds are listed in the order in which equal starts are reported.
PATTERNS = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # A shorter match holds no longer one, so the length can stand in the pattern.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that the models judge.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Words and identifiers.  The repetitions give nothing back, so a long run of letters is read once.
WORDS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]*+(?:[_-]?[A-Za-z][a-z]++)*+(?![A-Za-z0-9+/_=-])"
#: Characters are ASCII codes; a model is a table of CODES x CODES pairs.
CODES = 128
_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches, in code points, as an array of _SPAN.

    The parts between the matches and the matches themselves add up to the
    text, so their lengths give every position.
    """
    found = F.arrays_zip(
        F.split(text, pattern).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        good = F.coalesce(F.length(x["value"]) >= least, F.lit(False))
        spans = F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(f"array<{_SPAN}>").alias("spans"))

    empty = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    state = F.aggregate(found, start.cast(f"struct<at:int,spans:array<{_SPAN}>>"), lambda s, x: add(s, x).cast(f"struct<at:int,spans:array<{_SPAN}>>"))
    return F.when(text.rlike(pattern), state["spans"]).otherwise(empty)


def labelled_strings(docs: DataFrame, limit: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Strings (value, is_random) for training, at most ``limit`` of each label.

    Values that the patterns find are labelled random.  Words of twelve letters and
    more are labelled ordinary.  The sample is the first by hash, so it is
    drawn from the whole table and is the same on every run.
    """
    text = F.col(text_column)
    values = F.flatten(
        F.array(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for pattern, group, _ in PATTERNS.values()))
    )
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    samples = []
    for strings, is_random, least in ((values, True, 16), (words, False, 12)):
        one = docs.select(F.col(id_column).alias("id"), F.explode(strings).alias("value")).where(F.length("value") >= least)
        samples.append(one.orderBy(F.xxhash64("value", "id"), "value").limit(limit).select("value", F.lit(is_random).alias("is_random")))
    return samples[0].union(samples[1])


def train_ratio(strings: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from (value, is_random).

    Position ``a * CODES + b`` has log P(b | a, random) - log P(b | a,
    ordinary), with one added to every count.  Without examples of a label all
    its pairs are equally likely.
    """
    pairs = (
        strings.where(F.length("value") > 1)
        .select("is_random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i"))
        .select("is_random", F.ascii(F.substr("value", F.col("i"), F.lit(1))).alias("a"), F.ascii(F.substr("value", F.col("i") + 1, F.lit(1))).alias("b"))
        .where(f"a < {CODES} AND b < {CODES}")
    )
    counts = {True: [1.0] * CODES**2, False: [1.0] * CODES**2}
    for row in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[row["is_random"]][row["a"] * CODES + row["b"]] += row["count"]
    sums = {k: [sum(v[a * CODES : (a + 1) * CODES]) for a in range(CODES)] for k, v in counts.items()}
    return [
        math.log(counts[True][i] / sums[True][i // CODES]) - math.log(counts[False][i] / sums[False][i // CODES])
        for i in range(CODES**2)
    ]


def _is_random(value: Column, ratio: Column) -> Column:
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))

    def total(codes: Column) -> Column:
        scores = F.transform(codes, lambda b, i: F.when(i == 0, 0.0).otherwise(F.get(ratio, F.get(codes, i - 1) * CODES + b)))
        return F.aggregate(scores, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))

    # A one-element array binds its element to a name, so that it is computed once.
    return F.transform(F.array(codes), total)[0] > 0


def find_secrets(docs: DataFrame, ratio: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of credentials in every whole text.

    ``ratio`` comes from ``train_ratio``.  Returns one row per input row: the
    id; ``n_assign``, ``n_access`` and ``n_hex``, the matches of each pattern;
    ``base_sha256``, the SHA-256 of the patterns' spans written as
    ``spans`` is; and ``spans``, all spans as ``kind:start:end`` by start and
    kind, joined by commas, in code points with the end exclusive.  Strings that only the
    models find have the kind ``random`` and overlap no other span.

    A NULL or empty text has no spans.
    """
    kinds = [*PATTERNS, "random"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    located = docs.select(F.col(id_column), text.alias("t")).select(
        id_column,
        "t",
        *(_spans(F.col("t"), i, *PATTERNS[kind]).alias(kind) for i, kind in enumerate(PATTERNS)),
        _spans(F.col("t"), len(PATTERNS), LONG_STRING, 0, 1).alias("long"),
    )
    joined = located.withColumn("base", F.array_sort(F.concat(*PATTERNS)))
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratio)), ",").cast("array<double>")
    more = F.filter(
        "long",
        lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        & _is_random(F.substr("t", s["start"] + 1, s["end"] - s["start"]), table),
    )

    def written(spans: Column) -> Column:
        names = F.lit(kinds)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return joined.select(
        id_column,
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", more))).alias("spans"),
    )
