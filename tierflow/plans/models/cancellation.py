"""Predict an order line's cancellation risk from features available at order time."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from tierflow.functions.measures import rate
from tierflow.functions.orders import normalize_text, has_promotion, is_cancelled
from tierflow.operators.joins import join_lookup
from tierflow.operators.running import running_totals
from tierflow.session import run_concurrently
from tierflow.sources.workspace import ScratchFolder, measure

log = logging.getLogger(__name__)

# Feature hashing needs no vocabulary and gives unseen values a neutral weight. A few hundred values rarely collide.
_HASH_BUCKETS = 2**12

# Variance of the Gaussian prior on each coefficient, in log-odds. It shrinks rare values toward the mean.
_PRIOR_VARIANCE = 0.1

# Products and cities are excluded: most have too few lines to add signal beyond category and state.
BASE_FEATURES = (
    "fulfilment",
    "sales_channel",
    "ship_service_level",
    "category",
    "ship_state",
)

# Included only if they reduce validation squared error by more than _MIN_IMPROVEMENT (relative).
# The validation set is the end of the training period.
OPTIONAL_FEATURES = ("b2b", "size")
_VALIDATION_PERIOD = timedelta(days=14)
_MIN_IMPROVEMENT = 0.005


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics for predicted probabilities. A metric is None if it is undefined for the given labels."""

    area_under_roc: float | None
    mean_squared_error: float | None


def select_features(history: DataFrame, validation_start: date) -> Sequence[str]:
    """Decide whether to include OPTIONAL_FEATURES, using a train/validation split at `validation_start`."""
    feature_sets = (BASE_FEATURES, BASE_FEATURES + OPTIONAL_FEATURES)
    is_train = col("date") < validation_start

    def compute_validation_error(feature_cols: Sequence[str]) -> float:
        model = train_model(history.filter(is_train), scratch.new_path(), feature_cols)
        squared_error = (col("cancel_probability") - is_cancelled().cast("double")) ** 2
        return (
            score_lines(model, history.filter(~is_train), feature_cols)
            .agg(F.sum(squared_error))
            .first()[0]
            or 0.0
        )

    with ScratchFolder(history.sparkSession) as scratch:
        base_error, extended_error = run_concurrently(
            history.sparkSession, compute_validation_error, feature_sets
        )
    return feature_sets[extended_error < (1 - _MIN_IMPROVEMENT) * base_error]


def train_model(
    history: DataFrame, model_path: str, feature_cols: Sequence[str] = BASE_FEATURES
) -> LogisticRegressionModel:
    """Fit a logistic regression on historical lines, save it to a new directory and return the reloaded model.

    Lines with identical features and label are aggregated into one weighted row, so the input is scanned once
    and the optimizer iterates over a table bounded by the number of distinct combinations.
    """
    feature_exprs = _feature_columns(feature_cols)
    weighted_rows = (
        history.withColumns(feature_exprs)
        .groupBy(*feature_exprs, is_cancelled().cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit defined when the training data is empty or has only one class.
    pseudocounts = history.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    weighted_rows = weighted_rows.unionByName(
        pseudocounts, allowMissingColumns=True
    ).hint("rebalance")
    training_data = measure(weighted_rows, lines=F.sum("weight"))
    reg_param = 1 / (_PRIOR_VARIANCE * training_data.figures["lines"])
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
    )
    estimator.fit(_with_features(training_data.rows, feature_cols)).save(model_path)
    # Reload because a freshly fitted model references the session, which is not serializable after observing metrics.
    return LogisticRegressionModel.load(model_path)


def score_lines(
    model: LogisticRegressionModel,
    lines: DataFrame,
    feature_cols: Sequence[str] = BASE_FEATURES,
) -> DataFrame:
    """Add `cancel_probability` to each line. `feature_cols` must match the columns used in training."""
    scored = model.transform(
        _with_features(lines.withColumns(_feature_columns(feature_cols)), feature_cols)
    )
    return scored.select(
        *lines.columns,
        vector_to_array(col("probability"))[1].alias("cancel_probability"),
    )


def with_baseline(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `baseline_probability`: the historical cancellation rate by fulfilment and presence of `promotion_ids`."""
    segment_keys = ["fulfilment", "_unpromoted"]
    history, lines = (
        df.withColumn("_unpromoted", isnull("promotion_ids")) for df in (history, lines)
    )
    rates = history.groupBy(*segment_keys).agg(
        rate(is_cancelled()).alias("_rate"), count("*").alias("_lines")
    )
    overall_rate = F.sum(col("_rate") * col("_lines")) / F.sum("_lines")
    rate_lookup = measure(rates, overall=coalesce(overall_rate, lit(0.5)))
    joined = join_lookup(lines, rate_lookup, segment_keys)
    baseline = coalesce("_rate", lit(rate_lookup.figures["overall"]))
    return joined.withColumn("baseline_probability", baseline).drop(
        "_unpromoted", "_rate", "_lines"
    )


def evaluate_scores(
    scored: DataFrame, score_cols: list[str]
) -> dict[str, EvaluationMetrics]:
    """Evaluate several probability columns against `is_cancelled` in a single scan.

    ROC AUC is exact: each distinct score is a threshold, and tied pairs count as 0.5.
    """
    label = col("is_cancelled").cast("double")
    score = col("score")
    threshold_stats = (
        scored.unpivot("is_cancelled", score_cols, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            F.sum(label).alias("cancelled"),
            F.sum(1 - label).alias("kept"),
            F.sum((score - label) ** 2).alias("squared_error"),
        )
    )
    negatives_below = col("running_kept") - col("kept") / 2
    metrics = (
        running_totals(threshold_stats, [score], ["kept"], ["scorer"])
        .withColumn("right_pairs", col("cancelled") * negatives_below)
        .groupBy("scorer")
        .agg(
            try_divide(F.sum("right_pairs"), F.sum("cancelled") * F.sum("kept")),
            F.sum("squared_error") / F.sum(col("cancelled") + col("kept")),
        )
    )
    metrics_by_scorer = {
        scorer: EvaluationMetrics(auc, mse) for scorer, auc, mse in metrics.collect()
    }
    return dict.fromkeys(score_cols, EvaluationMetrics(None, None)) | metrics_by_scorer


def assess_cancellation_risk(
    lines: DataFrame, train_before: date, model_path: str
) -> DataFrame:
    """Train on lines before `train_before`, save the model to a new directory, score the rest and log the metrics."""
    is_history = (col("date") < train_before) & isnotnull("date")
    history = lines.filter(is_history)
    feature_cols = select_features(history, train_before - _VALIDATION_PERIOD)
    model = train_model(history, model_path, feature_cols)

    scored = score_lines(model, lines.filter(~is_history), feature_cols).withColumn(
        "is_cancelled", is_cancelled()
    )
    metrics = evaluate_scores(
        with_baseline(history, scored), ["cancel_probability", "baseline_probability"]
    )
    log.info(
        "model on %s: %s; baseline: %s",
        feature_cols,
        metrics["cancel_probability"],
        metrics["baseline_probability"],
    )
    return scored.select("index", "is_cancelled", "cancel_probability")


def _feature_columns(feature_cols: Sequence[str]) -> dict[str, Column]:
    """Return feature expressions: the trimmed, case-normalized columns plus the promotion features."""
    return {f"_{name}": normalize_text(name) for name in feature_cols} | {
        "_promoted": has_promotion().cast("string"),
        "_channel_and_promotion": concat_ws(
            "/", normalize_text("fulfilment"), isnull("promotion_ids")
        ),
    }


def _with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_feature_columns(feature_cols)),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(df)
