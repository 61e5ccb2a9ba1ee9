"""Word patterns and small helpers that the corpus operators share.

Java matches a character class fastest when it lists single characters, so the
patterns spell out the ASCII characters they exclude instead of giving ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.workspace import shared_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
ASCII_SPACES = " \t\n\x0b\f\r"


def _none_of(characters: str) -> str:
    return "[^" + "".join(f"\\x{ord(c):02x}" for c in characters) + "]"


#: A run of characters other than ASCII white space.
SPACED_WORD = _none_of(ASCII_SPACES) + "+"
#: A run of digits, lower-case letters a-z and characters beyond ASCII.
LOWER_WORD = _none_of("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c) in LOWER))) + "+"
#: The same words before the text is lower-cased.
MIXED_WORD = _none_of("".join(chr(c) for c in range(128) if not chr(c).isalnum())) + "+"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; other letters keep their case."""
    return F.translate(text, UPPER, LOWER)


def text_key(text: Column) -> Column:
    """The same key for equal texts; a NULL text counts as an empty one."""
    return F.md5(F.coalesce(text, F.lit("")))


def materialized(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows: those whose key (a 64-bit hash) is smallest, then by doc_id.

    In large tables, keys that are clearly too large go before the sort, so that what
    the partitions send does not grow with the table. Should a few keys hold most of the rows,
    the sample can turn out smaller.
    """
    total = df.count()
    if total > 4 * rows:
        df = df.where(key < F.lit(-(2**63) + 2**64 * 4 * rows // total))
    return df.orderBy(key, "doc_id").limit(rows)
