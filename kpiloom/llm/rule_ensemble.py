"""Quality scores from a sparse ensemble of readable rules.

Small decision trees are grown on statistics of labelled documents. Every path from
a root to a node is a rule, a conjunction of comparisons. A logistic regression with
a lasso penalty gives most rules no weight; the others become one Spark column
expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.toxicity import held_out
from kpiloom.sources.tables import read_table

#: Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000
TREES, DEPTH, LEAST_ROWS, CUTS = 24, 3, 10, 24
PENALTY, STEPS = 2e-3, 600

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, cut), all of which hold


def _removed(chars: str) -> Column:
    """How many characters of the text are in the regular-expression class."""
    return F.length("text") - F.length(F.regexp_replace("text", f"[{chars}]+", ""))


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics that rules may use. A null text counts as empty; shares of nothing are 0."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    lines = F.split("text", "\n")
    counted = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.length("text").alias("chars"),
        _removed("A-Z").alias("upper"),
        _removed("0-9").alias("digits"),
        _removed("#*$%&|<>").alias("symbols"),
        _removed(".,;:!?").alias("stops"),
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("own_words"),
        F.size(lines).alias("lines"),
        F.size(F.array_distinct(lines)).alias("own_lines"),
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return counted.select(
        "doc_id",
        F.log1p("words").alias("log_words"),
        share("chars", "words").alias("word_length"),
        share("upper", "chars").alias("upper_share"),
        share("digits", "chars").alias("digit_share"),
        share("symbols", "words").alias("symbols_a_word"),
        share("stops", "words").alias("stops_a_word"),
        share("own_words", "words").alias("own_word_share"),
        share("own_lines", "lines").alias("own_line_share"),
        share("words", "lines").alias("words_a_line"),
    )


STATISTICS = ["log_words", "word_length", "upper_share", "digit_share", "symbols_a_word", "stops_a_word", "own_word_share", "own_line_share", "words_a_line"]


def _tree_paths(x: np.ndarray, y: np.ndarray, columns: np.ndarray, path: Rule = ()) -> list[Rule]:
    """Grows a tree by Gini gain and returns the path to each of its nodes but the root."""
    found = [path] if path else []
    if len(path) == DEPTH or len(y) < 2 * LEAST_ROWS or y.min() == y.max():
        return found
    best = (1e-9, None, 0.0)
    for column in columns:
        for cut in np.unique(np.quantile(x[:, column], np.linspace(0.02, 0.98, CUTS))):
            above = x[:, column] > cut
            n = int(above.sum())
            if min(n, len(y) - n) < LEAST_ROWS:
                continue
            high, low, whole = y[above].mean(), y[~above].mean(), y.mean()
            gain = whole * (1 - whole) - (n * high * (1 - high) + (len(y) - n) * low * (1 - low)) / len(y)
            if gain > best[0]:
                best = (gain, column, float(cut))
    _, column, cut = best
    if column is None:
        return found
    for above in (True, False):
        rows = (x[:, column] > cut) == above
        found += _tree_paths(x[rows], y[rows], columns, (*path, (STATISTICS[column], above, cut)))
    return found


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, STATISTICS.index(name)] > cut) == above for name, above, cut in rule], axis=0)


@dataclass
class RuleEnsemble:
    """Rules with their weights, and the weight that every document has."""

    base: float
    rules: list[tuple[float, Rule]]

    def score(self) -> Column:
        """The probability of good quality, as an expression over the statistics."""
        total = F.lit(self.base)
        for weight, rule in self.rules:
            holds = F.lit(True)
            for name, above, cut in rule:
                holds = holds & (F.col(name) > cut if above else F.col(name) <= cut)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 5) -> RuleEnsemble:
    """Grows the trees on drawn rows and columns, then fits lasso weights by accelerated proximal steps.

    With one class only, or no rows, the ensemble has no rules and scores that class's side (no rows: 0.5).
    """
    if len(y) == 0 or y.min() == y.max():
        return RuleEnsemble(0.0 if len(y) == 0 else float(np.where(y[0] > 0, 3.0, -3.0)), [])
    random, rules = np.random.default_rng(seed), {}
    for _ in range(TREES):
        rows = random.integers(0, len(y), min(len(y), 4000))
        for rule in _tree_paths(x[rows], y[rows], random.choice(len(STATISTICS), 5, replace=False)):
            rules.setdefault(_holds(rule, x).tobytes(), rule)
    kept = list(rules.values())
    hits = np.stack([_holds(rule, x) for rule in kept], 1).astype(np.float64)
    spread = np.maximum(hits.std(0), 0.05)
    scaled = np.column_stack([np.ones(len(y)), hits / spread])
    rate = 4 * len(y) / np.linalg.norm(scaled, 2) ** 2
    weights = ahead = np.zeros(scaled.shape[1])
    for step in range(STEPS):
        slope = scaled.T @ (1 / (1 + np.exp(-scaled @ ahead)) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * PENALTY, 0)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return RuleEnsemble(float(weights[0]), [(float(w / s), rule) for w, s, rule in zip(weights[1:], spread, kept, strict=True) if w])


def fitted_rules(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules learned from at most ``SAMPLE`` labelled documents outside the held-out third."""
    drawn = labels.where(~held_out(3, 1) & F.col("quality").isNotNull()).select(F.col("doc_id").alias("drawn_id"), F.col("quality").alias("known_quality")).orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(SAMPLE)
    # ``drawn`` has SAMPLE rows at most, so texts needn't be shuffled to find its documents. Each text travels with its label in place of an id.
    labelled = documents.join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn_id")).select(F.struct("doc_id", "known_quality").alias("doc_id"), "text")
    found = text_statistics(labelled).select("doc_id.*", *STATISTICS).orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(SAMPLE)
    sample = found.select(*STATISTICS, "known_quality").toPandas().to_numpy(np.float64)
    return fit_rules(sample[:, :-1], sample[:, -1])


def quality_scores(documents: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """doc_id and score (0 to 1) of every document.

    The score is a generated column: a filter on it stays above the statistics, which would otherwise be computed once for every rule.
    """
    return text_statistics(documents).select("doc_id", F.explode(F.array(rules.score())).alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is at least 0.5."""
    documents = read_table(spark, sf_dir, "documents")
    rules = fitted_rules(documents, read_table(spark, sf_dir, "labels"))
    return quality_scores(documents, rules).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
