"""Find benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words. A window can
only occur in a document that holds every one of its shingles, so it is enough
to look for one necessary shingle per window, and the rarest one in the corpus
gives the fewest candidates. The job

1. matches the documents' shingles with those of the benchmark and counts them,
   which orders each window's shingles by rarity;
2. joins every window's rarest shingle with the matches. Its offset in the
   window fixes where the window would have to begin (positional bound), and it
   must fit between the document's ends (length bound);
3. compares the words at each candidate place with the window's own words.

Only step 3 decides, so a hash collision can cost time but no correctness.
Copies of one text share their work: the steps run per distinct text.

Edge cases: a NULL text or one without words has no windows and is never hit;
an item shorter than a window is one window as a whole; items that repeat each
count under their own id, and an item without an id hits words but is not
listed. Repeated document rows give repeated result rows. Columns other than
the id and the text are ignored. Without documents the result is empty; without items
no document is hit. Texts may have any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.words import LOWER_WORD, MIXED_WORD, all_matches, ascii_lower, materialized, table, text_key

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, n): every window of every item, its words joined by spaces."""
    words = items.select(
        F.col(item_id).alias("item_id"), all_matches(ascii_lower(F.col(text)), LOWER_WORD).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id",
        F.array_join(F.slice("words", F.col("start"), width), " ").alias("window"),
        F.least(F.size("words"), F.lit(width)).alias("n"),
    )


def _shingle(words: Column, position: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, position + i) for i in range(size)])


def _shingles(df: DataFrame, keep: list[str], words: str, sizes: list[int]) -> DataFrame:
    """One row per word position and size of a shingle that begins there: (*keep, position, shingle)."""
    places = df.select(*keep, words, F.posexplode_outer(words).alias("position", "__word"))
    if len(sizes) == 1:
        places = places.where(F.col("position") <= F.size(words) - sizes[0])
        return places.select(*keep, "position", _shingle(F.col(words), F.col("position"), sizes[0]).alias("shingle"))
    fitting = [F.when(F.col("position") <= F.size(words) - n, _shingle(F.col(words), F.col("position"), n)) for n in sizes]
    return places.select(*keep, "position", F.explode(F.array(*fitting)).alias("shingle")).where("shingle is not null")


def _candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(text_key, start, n): places where a window's rarest shingle occurs and the window fits.

    Shingles have SHINGLE_WORDS words; only windows shorter than that have shorter ones.
    Only A-Z are lower-cased, as in the windows: the lower case of some other letters,
    such as a Greek sigma, depends on what stands beside them.
    """
    pieces = windows.select("window", "n", F.split("window", " ").alias("words"))
    size = F.least("n", F.lit(SHINGLE_WORDS))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect()) or [SHINGLE_WORDS]
    window_shingles = materialized(
        reduce(DataFrame.unionByName, [_shingles(pieces.where(size == n), ["window", "n"], "words", [n]) for n in sizes])
    )
    texts = documents.select("text_key", all_matches(ascii_lower(F.col("text")), LOWER_WORD).alias("words")).withColumn(
        "n_words", F.size("words")
    )
    shared = _shingles(texts, ["text_key", "n_words"], "words", sizes).join(
        window_shingles.select("shingle").distinct(), "shingle", "left_semi"
    )
    matches = materialized(shared)
    frequency = matches.groupBy("shingle").count()
    rarest = (
        window_shingles.join(frequency, "shingle", "left")
        .groupBy("window", "n")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "position", "shingle")).alias("rarest"))
        .select("n", F.col("rarest.position").alias("offset"), F.col("rarest.shingle").alias("shingle"))
        .distinct()
    )
    return (
        matches.join(rarest, "shingle")
        .select("text_key", (F.col("position") - F.col("offset")).alias("start"), "n", "n_words")
        .where((F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.col("n_words")))
        .select("text_key", "start", "n")
        .distinct()
    )


def _covered_words(spans: Column) -> Column:
    """Words inside the union of (start, n) spans."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))

    def add(seen, span):
        end = span["start"] + span["n"]
        fresh = F.greatest(end - F.greatest(span["start"], seen["upto"]), F.lit(0))
        return F.struct((seen["covered"] + fresh).alias("covered"), F.greatest(seen["upto"], end).alias("upto"))

    return F.aggregate(F.sort_array(spans), start, add, lambda seen: seen["covered"])


def contaminated_texts(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, n_hit, item_ids) of every distinct text in which a window occurs.

    ``documents`` needs columns text_key and text, ``items`` item_id and text.
    """
    windows = materialized(item_windows(items))
    distinct = windows.select("window", "n").distinct()
    found = materialized(_candidates(documents, distinct))
    places = found.groupBy("text_key").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    texts = (
        documents.join(places, "text_key")
        .dropDuplicates(["text_key"])
        .select("text_key", "places", all_matches(ascii_lower(F.col("text")), LOWER_WORD).alias("words"))
    )
    occurring = (
        texts.select("text_key", "words", F.explode_outer("places").alias("place"))
        .select(
            "text_key",
            F.struct("place.start", "place.n").alias("span"),
            F.array_join(F.slice("words", F.col("place.start") + 1, F.col("place.n")), " ").alias("window"),
        )
        .join(windows.select("window", F.col("item_id").cast("string").alias("item_id")).distinct(), "window")
    )
    return occurring.groupBy("text_key").agg(
        _covered_words(F.collect_set("span")).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def decontaminate(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every document row."""
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "text_key", text_key(F.col("text"))
    )
    hits = materialized(contaminated_texts(docs.select("text_key", "text"), items))
    counted = docs.select(
        "doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(MIXED_WORD)), F.lit(0)).cast("long").alias("n_words")
    )
    return counted.join(hits, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it, the ids as a digest."""
    found = decontaminate(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
