"""Registry of batch reports, with a runner that publishes selected reports from the Silver table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.gold import amounts, places, products, sales, sketches, trends
from tierflow.plans.models import cancellation, forecast
from tierflow.plans.models.queries import TRAIN_BEFORE
from tierflow.plans.silver import enrichment
from tierflow.schema import LINE_KEY
from tierflow.session import run_concurrently
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import publish, read_table
from tierflow.sources.workspace import materialize, new_temp_path


def _derived_columns(lines: DataFrame) -> DataFrame:
    projected_df = lines.select("index", *LINE_KEY, "status", "date", "promotion_ids")
    return enrichment.with_derived_columns(projected_df).drop("date", "promotion_ids")


def _labelled_addresses(lines: DataFrame) -> DataFrame:
    return enrichment.apply_address_policy(
        lines.select("index", *LINE_KEY, *enrichment.ADDRESS_COLUMNS)
    )


def _estimated_orders(lines: DataFrame) -> DataFrame:
    return sketches.estimate_orders(materialize(sketches.build_order_sketches(lines)))


def _cancellation_risk(lines: DataFrame) -> DataFrame:
    return cancellation.assess_cancellation_risk(
        lines, TRAIN_BEFORE, new_temp_path(lines.sparkSession, "risk-model")
    )


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_daily_revenue": sales.daily_revenue,
    "gold_category_revenue": sales.category_revenue,
    "gold_status_fulfillment": sales.status_fulfillment,
    "gold_sales_by_category": sales.sales_by_category,
    "gold_sales_by_state": places.sales_by_state,
    "gold_fulfilment_rates": sales.fulfilment_rates,
    "gold_b2b_summary": sales.b2b_summary,
    "gold_net_revenue": sales.net_revenue,
    "gold_order_totals": sales.order_totals,
    "gold_promotion_summary": sales.promotion_summary,
    "promotion_code_revenue": sales.promotion_code_revenue,
    "gold_dashboard_cube": sales.dashboard_cube,
    "gold_monthly_growth": trends.monthly_growth,
    "gold_rolling_revenue": trends.rolling_revenue,
    "place_spelling_merge": places.merge_spellings,
    "top_skus_per_category": products.top_skus_per_category,
    "sku_revenue_concentration": products.revenue_concentration,
    "skus_bought_together": products.bought_together,
    "product_identity_groups": products.identity_groups,
    "amount_center": amounts.mean_and_median,
    "amount_outliers": amounts.mispriced_lines,
    "amount_clipped_mean": amounts.clipped_mean,
    "approx_amount_quantiles": amounts.percentiles_by_state,
    "approx_unique_orders": _estimated_orders,
    "silver_derived_columns": _derived_columns,
    "address_policy": _labelled_addresses,
    "category_revenue_forecast": forecast.forecast_revenue,
    "cancellation_risk": _cancellation_risk,
}


def publish_reports(
    spark: SparkSession,
    silver_path: str,
    reports_path: str,
    names: Sequence[str],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Overwrite one table per named report from a single Silver version and return the published tables."""
    if unknown_names := sorted(set(names) - REPORTS.keys()):
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {list(REPORTS)}"
        )
    lines = read_table(spark, silver_path)
    unique_names = list(dict.fromkeys(names))

    def publish_report(name: str) -> DataFrame:
        return publish(
            REPORTS[name](lines),
            f"{reports_path}/{name}",
            Layout(file_format=file_format),
        )

    return dict(
        zip(unique_names, run_concurrently(spark, publish_report, unique_names))
    )
