"""Find credentials in texts and tell live ones from copied examples.

Patterns alone cannot tell a leaked key from the sample key of a manual. What
differs is who holds it: a sample turns up with many owners who wrote their texts
independently, a live credential with one or a few. So every candidate value is
hashed, and its owners and repositories are counted over the whole corpus. Owners are
independent if each of them can be given a text of their own that holds the value: a
leak does not become a sample by being copied, nor by standing in many texts of one
owner, and a sample stays one if somebody collects copies of all its texts.

All matches are reported, tokens in known vendor formats as ``vendor``; ``live``
tells for each whether its value is taken for a real credential.

All matching runs in Spark's own regular expressions, each text once per kind,
and texts that repeat are scanned once.

Edge cases: a NULL text counts as an empty one. A row without an owner or a
repository still has its spans, but does not count as a holder. Positions are
code points from 0, the end is exclusive. Rows that repeat get repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.llm.words import all_matches, materialized, table

#: Kind, pattern, the group that holds the value, and its least length. Matches with shorter values are dropped.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]+)", 1, 16),
)
#: Formats that vendors give to tokens: a fixed prefix and a long random part.
VENDOR = ("vendor", r"((?:gh[pousr]_|glpat-|xox[abprs]-|sk-|AIza|eyJ)[A-Za-z0-9_.-]{16,})", 1, 16)
#: A value that at least so many independent owners hold is a copied example.
EXAMPLE_OWNERS = 10


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """An array with the gap before, the length and the value of every match of one kind.

    ``\\G`` ties each match to the end of the one before, so the gaps and the
    matches together cover the text from its beginning.
    """
    tied = rf"(?s)\G(.*?)({pattern})"
    parts = F.arrays_zip(
        F.transform(all_matches(text, tied, 1), F.length).alias("gap"),
        F.transform(all_matches(text, tied, 2), F.length).alias("length"),
        all_matches(text, tied, 2 + group).alias("value"),
    )
    return F.transform(
        parts,
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            p["gap"].alias("gap"),
            p["length"].alias("length"),
            F.when(F.length(p["value"]) >= least, F.sha2(p["value"], 256)).alias("secret"),
        ),
    )


def _could_hold(text: Column, kind: str, pattern: str, least: int) -> Column:
    """A quick test that no text with a lasting match fails."""
    return text.rlike({"access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}.get(kind, pattern))


def find_spans(texts: DataFrame) -> DataFrame:
    """(text_key, kind, start, end, secret) of every candidate in distinct texts.

    ``texts`` has text_key and text; secret is the SHA-256 of the value.
    """
    none = F.array().cast("array<struct<kind:string,number:int,gap:int,length:int,secret:string>>")
    found = [
        F.when(_could_hold(F.col("text"), k, p, n), _spans(F.col("text"), k, p, g, n)).otherwise(none)
        for k, p, g, n in (*KINDS, VENDOR)
    ]
    matches = (
        texts.select("text_key", F.concat(*found).alias("matches"))
        .where(F.size("matches") > 0)
        .dropDuplicates(["text_key"])
        .select("text_key", F.explode_outer("matches").alias("match"))
        .select("text_key", "match.*")
    )
    so_far = Window.partitionBy("text_key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (
        matches.withColumn("end", end)
        .where(F.col("secret").isNotNull())
        .select("text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "secret")
    )


def _independent(held: DataFrame, least: int) -> DataFrame:
    """(secret) of every value that at least ``least`` independent owners hold.

    ``held`` has secret, text_key and owner. So many owners can be given a text each
    unless fewer texts and owners together touch every pair of the two (Koenig's
    theorem), which is tried out. For this, ``least`` pairs of any text or owner are as good as all
    of them, and then the square of ``least`` pairs of a value always suffice.
    """
    pairs = held.where("owner IS NOT NULL").select("secret", "text_key", F.col("owner").cast("string").alias("owner")).distinct()
    for group, most in ((("secret", "text_key"), least), (("secret", "owner"), least), (("secret",), least * least)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("text_key", "owner"))
        pairs = pairs.withColumn("place", place).where(F.col("place") <= most).drop("place")
    ends = F.struct(F.concat(F.lit("text "), "text_key").alias("text"), F.concat(F.lit("owner "), "owner").alias("owner"))
    by_value = pairs.groupBy("secret").agg(
        F.collect_list(ends).alias("pairs"), F.count_distinct("text_key").alias("texts"), F.count_distinct("owner").alias("owners")
    )
    nothing = F.array().cast("array<array<string>>")

    def touch(chosen: Column, pair: Column) -> Column:
        touched = F.array_contains(chosen, pair["text"]) | F.array_contains(chosen, pair["owner"])
        more = F.array(F.array_append(chosen, pair["text"]), F.array_append(chosen, pair["owner"]))
        return F.when(touched, F.array(chosen)).when(F.size(chosen) < least - 1, more).otherwise(nothing)

    choices = F.aggregate(
        "pairs", F.array(F.array().cast("array<string>")), lambda seen, pair: F.flatten(F.transform(seen, lambda c: touch(c, pair)))
    )
    enough = (F.col("texts") >= least) & (F.col("owners") >= least)
    return by_value.where(F.when(enough, F.size(choices) == 0).otherwise(False)).select("secret")


def ownership(spans: DataFrame, holders: DataFrame) -> DataFrame:
    """(secret, owners, repositories, example): who holds each value.

    ``holders`` has text_key, owner and repository, one row per document. owners and
    repositories count all distinct ones; example tells whether EXAMPLE_OWNERS of the
    owners are independent.
    """
    held = materialized(holders.join(spans.select("text_key", "secret").distinct(), "text_key"))
    owners = held.select("secret", "owner").distinct().groupBy("secret").agg(F.count("owner").alias("owners"))
    repositories = held.select("secret", "repository").distinct().groupBy("secret").agg(F.count("repository").alias("repositories"))
    examples = _independent(held, EXAMPLE_OWNERS).withColumn("example", F.lit(True))
    return (
        owners.join(repositories, "secret")
        .join(examples, "secret", "left")
        .select("secret", "owners", "repositories", F.coalesce("example", F.lit(False)).alias("example"))
    )


def _kind_order(kind: Column) -> Column:
    return F.array_position(F.lit([k for k, *_ in (*KINDS, VENDOR)]), kind)


def scan_secrets(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str | None = None
) -> DataFrame:
    """(doc_id, spans) for every document row.

    spans is an array of structs (start, rank, kind, end, live, owners, repositories) by
    position; live tells whether the value is taken for a real credential, not a copied
    example, the last two how many hold it. Without a column for the repository, every
    document is one of its own.
    """
    docs = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(owner).alias("owner"),
        F.col(repository or doc_id).alias("repository"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("text_key", F.md5("text"))
    spans = materialized(find_spans(docs.select("text_key", "text")))
    counted = ownership(spans, docs.select("text_key", "owner", "repository"))
    judged = spans.join(counted, "secret").withColumn("live", ~F.col("example"))
    span = F.struct("start", _kind_order(F.col("kind")).alias("rank"), "kind", "end", "live", "owners", "repositories")
    per_text = materialized(judged.groupBy("text_key").agg(F.sort_array(F.collect_list(span)).alias("spans")))
    kind = dict(per_text.dtypes)["spans"]
    return docs.select("doc_id", "text_key").join(per_text, "text_key", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(kind)).alias("spans")
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every live span replaced by a mark; spans that overlap become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(seen: Column, span: Column) -> Column:
        inside = span["start"] < seen["at"]
        before = F.when(inside, F.lit("")).otherwise(
            F.concat(F.substring(text, (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int")), F.lit(mark))
        )
        return F.struct(F.concat(seen["done"], before).alias("done"), F.greatest(seen["at"], span["end"]).alias("at"))

    def rest(seen: Column) -> Column:
        return F.concat(seen["done"], F.substring(text, (seen["at"] + 1).cast("int"), F.length(text)))

    live = F.filter(spans, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, cut, rest)).otherwise(text)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's credentials: counts per kind, their places, how many look live, and who else holds them.

    holders gives the number of owners and of repositories of every span's value, in the order of spans.
    """
    found = scan_secrets(table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k, *_ in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != VENDOR[0])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["owners"], s["repositories"])), ",").alias("holders"),
    )
