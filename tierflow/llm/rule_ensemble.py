"""An interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu, AOAS 2008).

Every path in a forest of shallow trees is a conjunctive rule over text statistics. A lasso logistic regression selects
a small subset of the rules, which are compiled into one Spark column expression.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from tierflow.llm import corpus
from tierflow.llm.examples import MAX_EXAMPLES, sample_examples
from tierflow.llm.text_statistics import STATISTICS, text_statistics
from tierflow.sources.workspace import ScratchFolder, materialize, measure


@dataclass(frozen=True)
class EnsembleSettings:
    """Training hyperparameters: sample size limit, number and depth of trees, L1 penalty and random seed."""

    max_examples: int = MAX_EXAMPLES
    trees: int = 30
    depth: int = 3
    penalty: float = 0.003
    seed: int = 0


class Condition(NamedTuple):
    """A split predicate: `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Column) -> Column:
        """Evaluate the condition on a struct of statistics."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model whose log-odds of high quality are the `intercept` plus the `weights` of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_weights
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a column expression over a `text_statistics` struct."""
        terms = [
            _rule_indicator(rule, statistics) * weight
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and a `score` from 0 to 1 for each row, where higher means better quality.

        Scores depend only on the full text, so ids may be null or duplicated. Null or empty text is scored with all
        statistics 0. `above` is a strict comparison. Other columns are ignored, and empty input yields empty output.
        """
        features_df = docs.select(
            corpus.doc_id(), text_statistics(corpus.text()).alias("statistics")
        )
        return features_df.select(
            "doc_id", self.probability(col("statistics")).alias("score")
        )


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings = EnsembleSettings()
) -> RuleEnsemble:
    """Fit a model on the documents that `labels` (doc_id, label) marks as high quality (1) or low quality (0).

    See `sample_examples` for label edge cases. If either class has no examples, or no statistic separates the classes,
    every text is scored with the smoothed fraction of positive examples.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        sampled_df = sample_examples(docs, labels, settings.max_examples)
        features_df = sampled_df.select(
            "label", text_statistics(col("text")).alias("statistics")
        )
        examples = measure(features_df, scratch.table, good=count_if(col("label") == 1))
        n_positive = examples.figures["good"]
        n_negative = examples.row_count - examples.figures["good"]
        rules = (
            _extract_forest_rules(examples.rows, settings, scratch)
            if n_positive and n_negative
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        lasso = LogisticRegression(
            regParam=settings.penalty,
            elasticNetParam=1.0,
            maxIter=50,
            weightCol="count",
        )
        model = lasso.fit(
            _build_training_set(
                examples.rows,
                [_rule_indicator(rule, col("statistics")) for rule in rules],
            )
        )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _extract_forest_rules(
    examples: DataFrame, settings: EnsembleSettings, scratch: ScratchFolder
) -> list[Rule]:
    """Fit a random forest and return its distinct root-to-descendant paths, read from the saved model's node table."""
    params = {
        "numTrees": settings.trees,
        "maxDepth": settings.depth,
        "maxBins": 128,
        "featureSubsetStrategy": "0.5",
    }
    estimator = RandomForestClassifier(**params, seed=settings.seed, weightCol="count")
    path = scratch.new_path()
    estimator.fit(
        _build_training_set(examples, [col("statistics")[name] for name in STATISTICS])
    ).save(path)
    node_rows = (
        examples.sparkSession.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def iter_rules(tree_id: int, node_id: int, rule: Rule) -> Iterator[Rule]:
        node = nodes[tree_id, node_id]
        if node.leftChild >= 0:
            statistic, (threshold,) = (
                STATISTICS[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold,
            )
            for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
                # A deeper split on the same statistic and direction is tighter, so it replaces the earlier bound.
                other_conditions = [
                    condition
                    for condition in rule
                    if condition[:2] != (statistic, above)
                ]
                child_rule = tuple(
                    sorted([*other_conditions, Condition(statistic, above, threshold)])
                )
                yield child_rule
                yield from iter_rules(tree_id, child_id, child_rule)

    return sorted(
        {
            rule
            for tree_id in range(settings.trees)
            for rule in iter_rules(tree_id, 0, ())
        }
    )


def _rule_indicator(rule: Rule, statistics: Column) -> Column:
    """Return 1.0 where all of the rule's conditions are met, otherwise 0.0."""
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    ).cast("double")


def _build_training_set(examples: DataFrame, features: list[Column]) -> DataFrame:
    """Deduplicate the bounded sample, recording each example's frequency in `count`.

    A single sorted partition makes the model independent of input partitioning and runs each training step as one task.
    """
    distinct_df = examples.groupBy("label", array(*features).alias("features")).count()
    sorted_df = distinct_df.repartition(1).sortWithinPartitions("label", "features")
    return materialize(
        sorted_df.withColumn("features", array_to_vector(col("features")))
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree: Spark traverses expressions recursively, so a long chain would overflow its stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
