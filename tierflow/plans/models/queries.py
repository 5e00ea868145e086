"""Model jobs that read from a data directory. Trained models are saved to the session's shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.models import cancellation, forecast, pricing
from tierflow.sources.datasets import order_report, silver_lines
from tierflow.sources.workspace import new_temp_path

# Orders before this cutoff date are used for training; all others are scored.
TRAIN_BEFORE = date(2024, 2, 1)


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome for each held-out line."""
    model_path = new_temp_path(spark, "cancellation-model")
    return cancellation.assess_cancellation_risk(
        silver_lines(spark, data_dir), train_before, model_path
    )


def amount_estimate(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Estimate amounts from historical prices for lines that are undated, unpriced or on or after the cutoff date."""
    return pricing.estimate_amounts(
        order_report(spark, data_dir), train_before, new_temp_path(spark, "price-list")
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue for the next two weeks."""
    return forecast.forecast_revenue(silver_lines(spark, data_dir))
