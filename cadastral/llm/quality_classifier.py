"""Score text quality with a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path from
a root to a node is a conjunction of thresholds; a logistic model with an L1
penalty picks the few conjunctions that matter and weighs them. The result is
an ordinary Spark column expression, so scoring runs over any number of texts
without Python.

Trees and weights are fitted in numpy on the driver, on at most SAMPLE_ROWS
labelled texts (a documented bound; 13 numbers each). They are the texts with
the lowest hash of their statistics, so the choice does not depend on the order
of the rows.

Edge cases: a NULL text counts as an empty one and gets a score like any other.
Without labels of both kinds, every text scores the share of good labels, or 1
if there are none. Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.quality_rules import Condition, Rule, ratios
from cadastral.llm.text_statistics import with_text_statistics
from cadastral.llm.words import hash_sample, materialized, table

SAMPLE_ROWS = 20_000
TREES = 30
DEPTH = 3
BINS = 24
#: Strength of the L1 penalty, per labelled text.
PENALTY = 2e-4
STEPS = 600


@dataclass(frozen=True)
class RuleModel:
    """Log odds of good quality: the bias plus the weight of every rule that holds."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of good quality, from the columns of ``ratios()``."""
        terms = [
            F.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(weight)).otherwise(F.lit(0.0))
            for rule, weight in self.rules
        ]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.bias))))


def _split(x: np.ndarray, y: np.ndarray, cuts: list[np.ndarray], features: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold that lower the squared error most."""
    best, found = 1e-9, None
    total, n = y.sum(), len(y)
    for f in features:
        place = np.searchsorted(cuts[f], x[:, f], side="right")
        count = np.bincount(place, minlength=len(cuts[f]) + 1)[:-1].cumsum()
        part = np.bincount(place, weights=y, minlength=len(cuts[f]) + 1)[:-1].cumsum()
        inside = (count >= 10) & (n - count >= 10)
        if not inside.any():
            continue
        left, right = np.maximum(count, 1), np.maximum(n - count, 1)
        gain = np.where(inside, part**2 / left + (total - part) ** 2 / right - total**2 / n, 0)
        if gain.max() > best:
            best, found = gain.max(), (int(f), float(cuts[f][gain.argmax()]))
    return found


def _paths(x: np.ndarray, y: np.ndarray, names: list[str], cuts: list[np.ndarray], rng: np.random.Generator, path: Rule = ()) -> list[Rule]:
    """The conjunction of every node below the root of one tree."""
    if len(path) == DEPTH or len(y) < 20:
        return []
    features = rng.choice(len(names), size=max(2, len(names) // 2), replace=False)
    if (found := _split(x, y, cuts, features)) is None:
        return []
    f, cut = found
    above = x[:, f] >= cut
    out: list[Rule] = []
    for side in (True, False):
        longer = (*path, Condition(names[f], side, cut))
        out += [longer, *_paths(x[above == side], y[above == side], names, cuts, rng, longer)]
    return out


def _covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    tests = [(x[:, names.index(c.statistic)] >= c.threshold) == c.above for c in rule]
    return np.logical_and.reduce(tests)


def _lasso(covered: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and weights of the L1-penalised logistic model, by accelerated proximal steps."""
    n, k = covered.shape
    centre = covered.mean(axis=0)
    a = covered - centre
    scale = np.sqrt((a**2).mean(axis=0)) + 1e-6
    a /= scale
    step = 4.0 / (np.linalg.norm(a, 2) ** 2 / n + 1)
    w, old, bias, t = np.zeros(k), np.zeros(k), np.log((y.sum() + 1) / (n - y.sum() + 1)), 1.0
    for _ in range(STEPS):
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        at = w + (t - 1) / later * (w - old)
        error = 1 / (1 + np.exp(-(a @ at + bias))) - y
        old, t = w, later
        w = at - step * (a.T @ error / n)
        w = np.sign(w) * np.maximum(np.abs(w) - step * PENALTY, 0)
        bias -= step * error.mean()
    w = w / scale
    return float(bias - w @ centre), w


def fit_rule_model(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 7) -> RuleModel:
    """Fit on rows of statistics ``x`` (columns ``names``) and labels ``y`` (1 for good)."""
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 1.0
        return RuleModel(30.0 if share == 1 else -30.0, ())
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    found: dict[Rule, None] = {}
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    for _ in range(TREES):
        # As many poor as good texts, so that trees also tell the rarer kind apart.
        m = max(20, min(len(good), len(bad)))
        rows = np.concatenate([rng.choice(good, m), rng.choice(bad, m)])
        found.update(dict.fromkeys(_paths(x[rows], y[rows], names, cuts, rng)))
    columns, rules = {}, []
    for rule in found:
        covered = _covers(rule, x, names)
        if covered.any() and not covered.all():
            columns.setdefault(covered.tobytes(), (rule, covered))
    rules = [r for r, _ in columns.values()]
    if not rules:
        return RuleModel(float(np.log(y.mean() / (1 - y.mean()))), ())
    bias, weights = _lasso(np.column_stack([c for _, c in columns.values()]).astype(float), y)
    return RuleModel(bias, tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-4))


def labelled_sample(measured: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``rows`` labelled texts, chosen by hash.

    ``measured`` has doc_id and the columns of ``ratios()``, ``labels`` doc_id and quality.
    """
    names = list(ratios())
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    joined = measured.select("doc_id", *names).join(known, "doc_id")
    taken = hash_sample(joined, F.xxhash64(*names), rows).select("quality", *names).toPandas()
    return taken[names].to_numpy(float), taken["quality"].to_numpy(float)


def learn_quality(measured: DataFrame, labels: DataFrame) -> RuleModel:
    return fit_rule_model(*labelled_sample(measured, labels), list(ratios()))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score; the labels of every third document stay unseen."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    measured = materialized(with_text_statistics(documents).withColumns(ratios()).select("doc_id", *ratios()))
    labels = table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    scored = measured.withColumn("score", learn_quality(measured, labels).score())
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
