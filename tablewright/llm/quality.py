"""Score text quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Every path in a forest of shallow trees is a rule: a conjunction of thresholds on text statistics.
Lasso logistic regression selects a few rules, which compile to a single column expression, so
scoring is a plain scan and the model is interpretable. The score depends only on the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.literals import array, number
from tablewright.llm.expressions import evaluate_once
from tablewright.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tablewright.sources import local

MIN_SCORE = 0.3

_MAX_LASSO_STEPS = 20_000
_LASSO_TOLERANCE = 1e-6

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold condition on one statistic; ``relation`` is ``<=`` or ``>``."""

    statistic: str
    relation: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the score as an expression over a struct column named ``statistics``."""
        terms = (
            f"IF({_rule_to_sql(rule)}, {number(weight)}, 0D)"
            for rule, weight in self.weights.items()
        )
        log_odds = (
            f"aggregate({array([number(self.intercept), *terms])}, 0D, (a, b) -> a + b)"
        )
        return F.expr(f"1 / (1 + exp(-{log_odds}))")

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` per row, predicting 1 if ``score >= min_score``.

        A null text is scored as an empty one. Rows are scored independently regardless of id, other
        columns are ignored, and empty input produces an empty result.
        """
        features_df = docs.select("doc_id", _build_statistics_column())
        scored_df = features_df.select("doc_id", self.probability().alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= min_score).cast("int")
        )

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        features_df = docs.select(
            F.struct("*").alias("row"), _build_statistics_column()
        )
        return features_df.filter(self.probability() >= min_score).select("row.*")

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules as text with their weights, sorted by descending absolute weight."""
        rows = [
            (
                " AND ".join(f"{name} {op} {bound:.4g}" for name, op, bound in rule),
                weight,
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]
        return local.from_rows(spark, rows, "rule string, weight double")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, quality)``, where 1 is good and 0 is bad.

    At most ``max_examples`` labelled rows are sampled by id hash. Other label values and labels
    without a matching document are ignored, and rows are deduplicated. Unless both classes are
    present, the model has no rules and predicts the smoothed positive rate (0.5 with no examples).
    """
    examples = _sample_examples(docs, labels, max_examples)
    is_positive = examples["label"].to_numpy() == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    rules = (
        _fit_forest_rules(docs.sparkSession, examples, n_trees, max_depth)
        if n_pos and n_neg
        else []
    )
    if not rules:
        return RuleEnsemble(log((n_pos + 1) / (n_neg + 1)), {})

    indicators = np.column_stack(
        [*(_evaluate_rule(rule, examples) for rule in rules), is_positive]
    )
    row_keys = indicators.view(f"V{len(rules) + 1}")
    _, indices, counts = np.unique(row_keys, return_index=True, return_counts=True)
    coefs = fit_lasso_logistic(
        indicators[indices, :-1], is_positive[indices], counts, penalty
    )
    *weights, intercept = coefs.tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss + penalty * |weights| and return the weights, then the intercept.

    The intercept is not penalized. Runs accelerated proximal gradient descent (FISTA; Beck and
    Teboulle, 2009) on the driver: the sample deduplicates to a few hundred rule patterns, and MLlib
    would launch a Spark job for every iteration.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ x
    design = np.column_stack([x - means, np.ones(len(x))])
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = np.append(np.full(len(means), step_size * penalty), 0)
    weights = lookahead = np.zeros(len(shrinkage))
    for iteration in range(_MAX_LASSO_STEPS):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = (
            lookahead - step_size * (sample_weights * (probabilities - y)) @ design
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < step_size * _LASSO_TOLERANCE:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return np.append(weights[:-1], weights[-1] - means @ weights[:-1])


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    """Collect sampled statistics and labels in a deterministic order, for reproducible fits."""
    valid_labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    valid_labels = valid_labels.selectExpr(
        "doc_id", "double(quality) AS label"
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features_df = labelled.select(
        "doc_id", compute_text_statistics("text").alias("statistics"), "label"
    ).distinct()
    sample = features_df.orderBy(F.xxhash64("doc_id"), "label", "statistics").limit(
        max_examples
    )
    return (
        sample.toArrow().flatten().rename_columns(["doc_id", *STATISTIC_NAMES, "label"])
    )


def _evaluate_rule(rule: Rule, examples: pa.Table) -> np.ndarray:
    masks = (
        (examples[name].to_numpy() > bound) == (op == ">") for name, op, bound in rule
    )
    return np.logical_and.reduce(list(masks))


def _fit_forest_rules(
    spark: SparkSession, examples: pa.Table, n_trees: int, max_depth: int
) -> list[Rule]:
    train_df = spark.createDataFrame(examples).coalesce(1)
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=1024, seed=0
    )
    model = forest.fit(
        train_df.select(
            array_to_vector(F.array(*STATISTIC_NAMES)).alias("features"), "label"
        )
    )
    return sorted(set(parse_tree_paths(model.toDebugString)))


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each node in MLlib's ``toDebugString``, dropping redundant conditions."""
    path = {}
    for indent, feature, op, bound in _BRANCH_PATTERN.findall(debug_string):
        path = {level: cond for level, cond in path.items() if level < len(indent)}
        path[len(indent)] = Condition(STATISTIC_NAMES[int(feature)], op, float(bound))
        tightest_bounds = {
            (cond.statistic, cond.relation): cond for cond in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _build_statistics_column() -> Column:
    return evaluate_once(compute_text_statistics("text")).alias("statistics")


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"statistics.{name} {op} {number(bound)}" for name, op, bound in rule
    )
