"""Document quality classification with a sparse rule ensemble (RuleFit: Friedman and Popescu, 2008).

Each path in a random forest of shallow trees trained on text statistics is a candidate rule. Lasso logistic regression
selects a small subset, which is compiled into a single column expression.
"""

import functools
import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.frames import bounded_sample, pack_row
from queuelens.llm.text_statistics import STATISTICS, text_statistics
from queuelens.sources.scratch import materialise, release

_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, is_above, threshold)`` conditions, each comparing a statistic to a threshold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, statistics: Column) -> Column:
        """Return a boolean column that evaluates the rule on a struct of statistics."""
        predicates = (
            (statistics[name] > threshold) == is_above
            for name, is_above, threshold in self.conditions
        )
        return functools.reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {'>' if above else '<='} {limit:.4g}"
            for name, above, limit in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return a column with the probability of good quality, given a struct of statistics."""
        terms = (
            rule.holds(statistics).cast("double") * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a seeded sample of at most ``sample_rows`` labelled documents.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the lowest label and the text with the fewest words. With fewer than two classes, the ensemble has no rules
    and predicts the smoothed positive rate for every text.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    doc_labels = materialise(doc_labels.join(texts.select("id").distinct(), "id"))
    sample = texts.join(
        F.broadcast(bounded_sample(doc_labels, "id", sample_rows, seed)), "id"
    )
    sample = sample.select("id", "label", text_statistics("text").alias("statistics"))
    sample = sample.groupBy("id", "label").agg(F.min("statistics").alias("statistics"))
    # Write the bounded sample to a single sorted file so the fit does not depend on how the corpus is partitioned.
    sample = materialise(sample.repartition(1).sortWithinPartitions("id"))

    positive_count, total_count = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    rules = (
        _generate_candidate_rules(sample, num_trees, max_depth, seed)
        if 0 < positive_count < total_count
        else []
    )
    prior = RuleEnsemble(
        math.log((positive_count + 1) / (total_count - positive_count + 1)), {}
    )
    ensemble = _fit_rule_weights(sample, rules, l1_penalty) if rules else prior
    release(doc_labels, sample)
    return ensemble


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite a ``score`` column with the probability that the full text is of good quality.

    All rows are preserved. Null texts are scored as empty strings, and identical texts get the same score.
    """
    return _score_documents(docs.drop("score"), ensemble, text_column).select(
        "row.*", "score"
    )


def filter_by_quality(
    docs: DataFrame, ensemble: RuleEnsemble, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return (
        _score_documents(docs, ensemble, text_column)
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each non-root tree node in an MLlib debug string.

    If a path bounds a statistic twice in the same direction, only the later, tighter threshold is kept.
    """
    path: dict[int, tuple[str, bool, float]] = {}
    for indent, feature, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = (
            STATISTICS[int(feature)],
            comparison == ">",
            float(threshold),
        )
        yield Rule(
            tuple(
                sorted(
                    {condition[:2]: condition for condition in path.values()}.values()
                )
            )
        )


def _score_documents(
    docs: DataFrame, ensemble: RuleEnsemble, text_column: str
) -> DataFrame:
    with_statistics = docs.select(
        pack_row(docs), text_statistics(text_column).alias("statistics")
    )
    return with_statistics.select(
        "row", ensemble.probability(F.col("statistics")).alias("score")
    )


def _generate_candidate_rules(
    sample: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(F.array(*(f"statistics.{name}" for name in STATISTICS)))
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=256,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = forest.fit(sample.coalesce(1).select("label", features.alias("features")))
    return sorted(set(parse_tree_rules(model.toDebugString)))


def _fit_rule_weights(
    sample: DataFrame, rules: list[Rule], l1_penalty: float
) -> RuleEnsemble:
    features = array_to_vector(
        F.array(*(rule.holds(F.col("statistics")).cast("double") for rule in rules))
    )
    lasso = LogisticRegression(regParam=l1_penalty, elasticNetParam=1.0)
    model = lasso.fit(sample.coalesce(1).select("label", features.alias("features")))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )
