"""Statistics of whole texts, as Spark column expressions.

Every statistic is computed inside its own row, so the job needs no shuffle and
a very long text costs one row's memory. Words are the runs of characters other
than ASCII white space; a NULL text has no words and no lines, and all its
counts are 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.llm.words import ASCII_SPACES

SYMBOLS = "#*$%&|<>"

#: The counts of a text (all long). n_dup_lines: lines with a word that equal an
#: earlier line; n_repeat_words: words in three-word windows that occur at least
#: twice in the text; n_capitals: letters A-Z; n_marks: exclamation marks.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_marks",
)


def _replaced(text: Column, characters: str, by: str) -> Column:
    """Each of the characters replaced; much quicker than ``translate`` on long texts."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(by)), characters, text)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by the columns of COUNTS; all other columns stay."""
    kept = [c for c in docs.columns if c != text]
    t = F.coalesce(F.col(text), F.lit(""))
    spaced = _replaced(t, ASCII_SPACES.replace(" ", ""), " ")
    rest = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("rest")
    df = docs.select(
        rest,
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(t, "\n"), lambda line: F.length(F.trim(_replaced(line, "\t\x0b\f\r", " "))) > 0).alias("lines"),
        F.struct(
            F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            (F.length(t) - F.length(_replaced(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.regexp_count(t, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            (F.length(t) - F.length(_replaced(t, "!", ""))).cast("long").alias("n_marks"),
        ).alias("characters"),
    )
    words = F.col("words")
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    df = df.select(
        "rest",
        "characters",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        ).alias("sizes"),
        F.slice(hashes, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    df = df.withColumn("ordered", F.sort_array("windows"))
    ordered = F.col("ordered")
    twice = F.size(F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1)))
    df = df.withColumn("repeats", twice > 0).drop("ordered")
    # Only texts with a repeated window need the windows' places.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(F.col("repeats"), placed)).drop("windows", "repeats")
    p = F.col("placed")
    again = F.filter(p, lambda w, i: (w["h"] == F.get(p, i - 1)["h"]) | (w["h"] == F.get(p, i + 1)["h"]))
    df = df.withColumn("starts", F.sort_array(F.transform(again, lambda w: w["i"]))).drop("placed")
    s = F.col("starts")
    gaps = F.transform(s, lambda at, i: F.coalesce(F.least(F.get(s, i + 1) - at, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)
    counts = {
        **{c: F.col("sizes")[c] for c in ("n_words", "n_lines", "n_dup_lines", "n_distinct_words")},
        **{c: F.col("characters")[c] for c in ("word_chars", "n_symbols", "n_capitals", "n_marks")},
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }
    return df.select("rest.*", *[counts[c].alias(c) for c in COUNTS])
