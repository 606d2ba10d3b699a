"""Rule-based cleaning that judges lines first and then the document.

Every line is tested for the marks of running text, for menus and for
boilerplate phrases.  Lines that fail are removed; a document that loses too
much of its text that way, or that is very short or repeats itself, is
rejected.  All steps are column expressions over one row, so cleaning needs no
shuffle and no document is held apart from its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space and the controls tab to carriage return.
GAP = r"[ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"
#: A line of running text has a mark that ends a sentence or clause before white space, a quote or its end.
SENTENCE = r"[.!?;:,…。！？]([\"'”’»)\]]|[ \t-\r]|$)"
#: Menus and breadcrumbs: three separators with short entries between them.
MENU = r"[|›»•·>](?:[^|›»•·>]{0,40}+[|›»•·>]){2}"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "uses cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "share on facebook",
    "click here to",
    "skip to content",
    "powered by",
)
#: The repetition gives nothing back, as one that could would need a stack as deep as the menu is long.
#: What a line holds of page furniture: menu entries with their separators, and phrases with the words around them.
FURNITURE = (
    r"[^|›»•·>]{0,40}[|›»•·>](?:[^|›»•·>]{0,40}[|›»•·>]){2,}+[^|›»•·>]{0,40}"
    rf"|.{{0,20}}(?i:{'|'.join(BOILERPLATE)}).{{0,20}}"
)
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words that lie in a window of WINDOW words which occurs again."""

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        return F.transform(F.array(F.array_sort(F.transform(again, lambda x: x["i"]))), spread)[0]

    def spread(starts: Column) -> Column:
        # Each window adds what the next one does not cover again.
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    # A one-element array binds its element to a name, so that it is computed once.
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    exact = F.transform(F.array(ordered), covered)[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(exact)


def judge_lines(docs: DataFrame, min_kept_percent: int = 50, text_column: str = "text") -> DataFrame:
    """Add the measures, the verdict and the cleaned text of every document.

    Keeps all rows and all columns but one named ``judged``, and adds a struct of that name with: n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines equal to
    an earlier one), n_repeat_words (words in a five-word window that occurs
    again), base_failed (fewer than MIN_WORDS words, or over
    MAX_REPEAT_PERCENT percent of them repeated), kept, n_removed_lines and
    clean_text.

    ``kept`` is false for base_failed, and where the lines that pass hold less
    than ``min_kept_percent`` percent of the characters.  A NULL or empty text
    has no words and is rejected.  Lines without a word are neither judged nor
    removed.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.drop("judged").select(
        F.struct("*").alias("row"),
        text.alias("t"),
        F.array_remove(F.split(text, GAP), "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    hashed = parts.withColumns(
        {
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
            "spoken": F.filter("lines", lambda line: line.rlike(r"[^ \t-\r]")),
            "passed": F.filter("lines", lambda line: ~line.rlike(r"[^ \t-\r]") | _passes(line)),
        }
    )
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>")
    )
    windowed = hashed.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    measured = windowed.select(
        "row",
        "t",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes"), F.col("windows")).alias("n_repeat_words"),
        (F.size("lines") - F.size("passed")).alias("n_removed_lines"),
        F.concat_ws("\n", "passed").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = 100 * F.length("clean_text") >= min_kept_percent * F.length("t")
    # Spark moves a filter on the verdict below the steps above and repeats them
    # inside each other there, at a cost that grows with the square of the text.  It
    # does not move one across a row number, and row numbers are never negative.
    enough &= F.monotonically_increasing_id() >= 0
    return measured.select(
        "row.*",
        F.struct(
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & enough).alias("kept"),
            "n_removed_lines",
            "clean_text",
        ).alias("judged"),
    )


def _passes(line: Column) -> Column:
    """Whether a line is running text and not for the most part page furniture."""
    phrases = "|".join(BOILERPLATE)
    clean = ~line.rlike(MENU) & ~line.rlike(f"(?i){phrases}")
    # Only lines with a mark of furniture are measured.
    return line.rlike(SENTENCE) & (clean | (2 * F.length(F.regexp_replace(line, FURNITURE, "")) >= F.length(line)))
