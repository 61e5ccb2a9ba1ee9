"""Judge urls by host and path rules with a sorted sweep.

A rule names a host and the beginning of a path. Written with its host labels in
reverse and a mark behind the host (``example.net`` and ``/en/`` give
``net.example//en/``), a rule covers exactly the keys that begin with it: one interval
of the sorted keys. A url's
host lies below each of its own suffixes, so a url gets one such key per suffix
that is as long as some rule's host.

The sweep sorts rule openings, rule endings and url keys together. A running sum
of openings and endings is the height of the stack of active rules at each key,
and the rule on top is the last one opened at that height, so nested rules need
no search. Every task sweeps a share of the urls against all rules; the share is
dealt by hash, hence one frequent host does not pile up anywhere. Each distinct
host and path is judged once.

Edge cases: a NULL url or one without ``://`` has an empty host and path and
gets the default verdict, as does any url that no rule fits. Rules that repeat a
host and path count once; if they disagree, ``block`` wins. A rule with a NULL
field fits nothing; one with an empty path fits its hosts as a whole. Without pages, the
result is empty. Rows that repeat are all judged; other columns are kept, but one named
``judged`` gives way to the verdict. A url may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.llm.words import ascii_lower, table

#: Sorts after every character that a url key can hold.
LAST = "\U0010ffff"
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column) -> Column:
    """The sort key of host labels and the path. No host holds a slash, so that a host
    never runs on into a longer label, even where the path is empty."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), "path")


def _rule_events(rules: DataFrame) -> DataFrame:
    """An opening and an ending row for each rule; at one key, endings come first and keys last."""
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = _key(F.split("host", r"\."))
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    return rules.select(
        F.explode(
            F.array(
                F.struct(key.alias("key"), F.lit(1).alias("step"), rule.alias("opened")),
                F.struct(F.concat(key, F.lit(LAST)).alias("key"), F.lit(-1).alias("step"), F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened")),
            )
        ).alias("event")
    ).select("event.*")


def _judge(addresses: DataFrame, rules: DataFrame, shares: int) -> DataFrame:
    """(host, path, rule, verdict) of the longest fitting rule for each distinct host and path."""
    depths = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect() if r[0] and r[0] > 0]
    labels = F.split("host", r"\.")
    suffixes = [
        F.when(F.size(labels) >= d, _key(F.slice(labels, -d, d))) for d in sorted(depths)
    ] or [F.lit(None).cast("string")]
    keys = (
        addresses.select("host", "path", F.explode(F.array(*suffixes)).alias("key"))
        .where(F.col("key").isNotNull())
        .select(
            F.pmod(F.xxhash64("host", "path"), F.lit(shares)).alias("share"),
            "key",
            F.lit(0).alias("step"),
            F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"),
            F.struct("host", "path").alias("address"),
        )
    )
    events = _rule_events(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
        "key",
        "step",
        "opened",
        F.lit(None).cast("struct<host:string,path:string>").alias("address"),
    )
    order = [F.col("key"), F.when(F.col("step") == 0, 2).otherwise(F.col("step"))]
    sweep = Window.partitionBy("share").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("share", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        keys.unionByName(events)
        .withColumn("height", F.sum("step").over(sweep))
        .withColumn("top", F.last("opened", ignorenulls=True).over(level))
    )
    fits = swept.where(F.col("address").isNotNull() & (F.col("height") > 0))
    return (
        fits.groupBy("address")
        .agg(F.max(F.struct(F.length("top.rule").alias("length"), F.col("top.rule"), F.col("top.verdict"))).alias("best"))
        .select("address.host", "address.path", "best.rule", "best.verdict")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with one more column ``judged``: struct(host, path, rule, verdict).

    ``rules`` has string columns host, path and verdict; its longest fitting rule wins.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c != "judged"]
    placed = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    shares = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    verdicts = _judge(placed.select("host", "path").distinct(), rules, shares)
    return placed.join(verdicts, ["host", "path"], "left").select(
        "page.*",
        F.struct("host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")).alias("judged"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict under RULES."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "judged.*")
