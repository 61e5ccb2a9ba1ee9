"""Learn an ordered list of readable rules that reject poor texts.

Sequential covering: from labelled texts, grow one conjunction of thresholds at
a time (each step adds the condition with the best FOIL gain), prune it on texts
it was not grown from, take the texts it covers away and go on. The result is a
list of rules such as ``symbols_per_word >= 0.8``, which Spark evaluates as one
ordered conditional expression.

Every learning step reads only counts per statistic, bin and label, which Spark
aggregates over all labelled texts; what reaches the driver does not grow with
the data.

Edge cases: a NULL text counts as an empty one. Texts that no rule covers are
kept, so with no labels, or labels of one kind only, nothing is rejected by a
learned rule. Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.text_statistics import with_text_statistics
from cadastral.llm.words import materialized, table

BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 3
#: A rule must be right about this share of the texts it rejects, judged on texts it was not grown from.
MIN_PRECISION = 0.9
#: and cover at least this many of them.
MIN_COVER = 5


def ratios() -> dict[str, Column]:
    """What the conditions compare: ratios of the counts that text_statistics gives."""
    per_word = F.greatest("n_words", F.lit(1))
    per_char = F.greatest("word_chars", F.lit(1))
    per_line = F.greatest("n_lines", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "duplicate_line_share": F.col("n_dup_lines") / per_line,
        "repeated_word_share": F.col("n_repeat_words") / per_word,
        "distinct_word_share": F.col("n_distinct_words") / per_word,
        "capital_share": F.col("n_capitals") / per_char,
        "marks_per_word": F.col("n_marks") / per_word,
    }


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold`` if above, else ``statistic < threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row (from 1), NULL if none does."""
    return reduce(
        lambda chain, i: chain.when(_holds(rules[i]), i + 1), range(1, len(rules)), F.when(_holds(rules[0]), 1)
    ) if rules else F.lit(None).cast("int")


def _bins(labelled: DataFrame, statistics: list[str]) -> dict[str, list[float]]:
    """Thresholds per statistic: its quantiles over the good and over the poor texts."""
    share = [i / BINS for i in range(1, BINS)]
    rows = labelled.groupBy("quality").agg(*[F.percentile_approx(s, share, 10_000).alias(s) for s in statistics]).collect()
    return {s: sorted({cut for r in rows for cut in r[s] or []}) for s in statistics}


def _gain(good: int, bad: int, good_before: int, bad_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def _counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[dict, int, int]:
    """How many good and bad texts lie in each bin of each statistic, and in all."""
    places = [
        F.struct(
            F.lit(s).alias("statistic"),
            reduce(lambda n, t: n + F.when(F.col(s) >= t, 1).otherwise(0), cuts, F.lit(0)).alias("bin"),
        )
        for s, cuts in thresholds.items()
    ]
    found = (
        rows.select("quality", F.explode(F.array(*places)).alias("place"))
        .groupBy("place")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .collect()
    )
    counts = {(r.place.statistic, r.place.bin): (int(r.good), int(r.bad)) for r in found}
    one = next(iter(thresholds))
    return counts, sum(g for (s, _), (g, _) in counts.items() if s == one), sum(b for (s, _), (_, b) in counts.items() if s == one)


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the best gain on these rows, and how many good texts it lets through."""
    counts, good, bad = _counts(rows, thresholds)
    best, gain, left = None, 0.0, good
    for statistic, cuts in thresholds.items():
        good_above, bad_above = good, bad
        for i, cut in enumerate(cuts):
            g, b = counts.get((statistic, i), (0, 0))
            good_above, bad_above = good_above - g, bad_above - b
            for above, g2, b2 in ((True, good_above, bad_above), (False, good - good_above, bad - bad_above)):
                if (new := _gain(g2, b2, good, bad)) > gain:
                    best, gain, left = Condition(statistic, above, cut), new, g2
    return best, left


def _pruned(rule: Rule, held: DataFrame) -> tuple[Rule, int, int]:
    """The leading part of the rule that does best on held-back texts, with its good and bad texts there."""
    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = [F.sum(F.when(_holds(p), q).otherwise(0)) for p in parts for q in (F.col("quality"), 1 - F.col("quality"))]
    row = [int(x or 0) for x in held.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
    scored = [((row[2 * i + 1] - row[2 * i]) / max(1, row[2 * i] + row[2 * i + 1]), -i) for i in range(len(parts))]
    best = -max(scored)[1]
    return parts[best], row[2 * best], row[2 * best + 1]


def learn_rules(labelled: DataFrame, statistics: list[str]) -> list[Rule]:
    """Rules that reject texts of quality 0, most useful first.

    ``labelled`` has the statistics and an int column quality (0 or 1). A third
    of the rows, dealt by hash, is held back for pruning.
    """
    labelled = labelled.where(F.col("quality").isin(0, 1))
    third = F.pmod(F.xxhash64(*statistics), F.lit(3)) == 0
    grow, held = labelled.where(~third), labelled.where(third)
    thresholds = {s: cuts for s, cuts in _bins(labelled, statistics).items() if cuts}
    rules: list[Rule] = []
    while thresholds and len(rules) < MAX_RULES:
        rule: Rule = ()
        good = 1
        while good and len(rule) < MAX_CONDITIONS:
            condition, good = _best_condition(grow.where(_holds(rule)), thresholds)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        rule, good, bad = _pruned(rule, held)
        if bad < MIN_COVER or bad < MIN_PRECISION * (good + bad):
            break
        rules.append(rule)
        grow, held = grow.where(~_holds(rule)), held.where(~_holds(rule))
    return rules


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and the learned verdict.

    The fixed limits reject texts of under 50 words and texts of which more than
    half the words lie in repeated three-word windows.
    """
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    counted = materialized(with_text_statistics(documents))
    measured = counted.withColumns(ratios())
    labels = table(spark, source_dir, "labels").select("doc_id", "quality").dropna()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The fixed limits need no learning, so the rules are learned from what these leave.
    labelled = materialized(measured.where(~failed).join(labels, "doc_id").select("quality", *ratios()))
    rule = rejected_by(learn_rules(labelled, list(ratios())))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rejected_by_rule"),
    )
