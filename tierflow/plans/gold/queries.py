"""Gold table and report queries over a data directory. Tables are written to the session's shared directory."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierflow.functions.instants import to_utc_date
from tierflow.plans.gold import (
    amounts,
    places,
    products,
    publishing,
    refresh,
    reports,
    sales,
    sketches,
    trends,
)
from tierflow.plans.lakehouse import Lakehouse, roll_back_delivery
from tierflow.plans.silver.cleaning import clean_rows
from tierflow.plans.silver.merging import merge_lines, apply_upserts
from tierflow.plans.silver.rebuild import current_lines, rebuild_silver, write_silver
from tierflow.schema import EXPORT_ORDER
from tierflow.sources.datasets import (
    bronze_lines,
    dataset_path,
    landing_lines,
    silver_lines,
    silver_updates,
)
from tierflow.sources.tables import publish
from tierflow.sources.workspace import materialize, new_temp_path

# Bronze rows ingested before this time are used for the full Silver rebuild; the rest are merged incrementally.
REBUILD_CUTOFF = datetime(2024, 2, 16, tzinfo=UTC)

# Ingestion date of the deliveries to roll back.
FAULTY_DAY = date(2024, 1, 27)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units, orders and lines per order date, null dates first."""
    return _publish_gold_table(spark, data_dir, "daily_revenue")


def gold_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units, orders and lines per category, highest revenue first."""
    return _publish_gold_table(spark, data_dir, "category_revenue")


def gold_status_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders and revenue per order status and fulfilment channel."""
    return _publish_gold_table(spark, data_dir, "status_fulfillment")


def gold_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units and the average amount per category and size."""
    return _publish_gold_table(spark, data_dir, "sales_by_category")


def gold_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue and orders per city, with state subtotals and a grand total."""
    return _publish_gold_table(spark, data_dir, "sales_by_state")


def gold_fulfilment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shipped, unshipped and cancelled rates per channel and courier status."""
    return _publish_gold_table(spark, data_dir, "fulfilment_status")


def gold_b2b_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison of B2B and B2C sales."""
    return _publish_gold_table(spark, data_dir, "b2b_summary")


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three core tables in one run and return control totals for the published data."""
    tables = publishing.publish_gold(
        spark, dataset_path(data_dir, "silver_lines"), new_temp_path(spark, "gold")
    )
    return publishing.control_totals(tables)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue, merge updates into Silver, then refresh and flag the affected dates."""
    silver = write_silver(silver_lines(spark, data_dir), new_temp_path(spark, "silver"))
    daily_revenue_path = f"{new_temp_path(spark, 'gold')}/daily_revenue"
    refresh.refresh_daily_revenue(silver, daily_revenue_path)
    merged_version = merge_lines(silver, silver_updates(spark, data_dir))
    daily_revenue_df = refresh.refresh_daily_revenue(silver, daily_revenue_path)
    is_refreshed = col(refresh.SILVER_VERSION) == merged_version.number
    return daily_revenue_df.withColumn("refreshed", is_refreshed).drop(
        refresh.SILVER_VERSION
    )


def open_tables_publish(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish Silver and Gold for external readers before and after upserts, and return each run's control totals."""
    root = new_temp_path(spark, "open-tables")
    lines = silver_lines(spark, data_dir)
    initial_totals_df, updated_totals_df = (
        materialize(publishing.publish_open_tables(df, root, file_format)).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, df in enumerate(
            (lines, apply_upserts(lines, silver_updates(spark, data_dir))), start=1
        )
    )
    return initial_totals_df.union(updated_totals_df)


def silver_reports_publish(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("gold_net_revenue", "amount_center"),
) -> DataFrame:
    """Build Silver from Bronze rows ingested before REBUILD_CUTOFF, merge the rest, and publish the named reports."""
    bronze_df = bronze_lines(spark, data_dir)
    is_before_cutoff = col("ingest_timestamp") < REBUILD_CUTOFF
    silver = write_silver(
        current_lines(bronze_df.filter(is_before_cutoff)),
        new_temp_path(spark, "silver"),
    )
    merge_lines(silver, clean_rows(bronze_df.filter(~is_before_cutoff)))
    reports_df = publishing.union_tables(
        reports.publish_reports(
            spark, silver.path, new_temp_path(spark, "reports"), names
        )
    )
    columns = sorted(
        reports_df.columns[1:], key=lambda name: name not in ("date", "category")
    )
    return reports_df.select(col("table_name").alias("report"), *columns)


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, day: date = FAULTY_DAY
) -> DataFrame:
    """Build Silver and Gold, roll back the files ingested on `day`, and return the reverted or deleted lines."""
    bronze_path = dataset_path(data_dir, "bronze_lines")
    root = new_temp_path(spark, "withdrawal")
    rebuild_silver(spark, bronze_path, f"{root}/silver")
    publishing.publish_gold(spark, f"{root}/silver", f"{root}/gold")
    delivery_df = bronze_lines(spark, data_dir).filter(
        to_utc_date("ingest_timestamp") == day
    )
    return roll_back_delivery(
        delivery_df, bronze_path, f"{root}/silver", f"{root}/gold"
    )


def gold_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with cancellations reported separately."""
    return sales.net_revenue(silver_lines(spark, data_dir))


def gold_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    return sales.order_totals(silver_lines(spark, data_dir))


def gold_promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lines with and without a promotion in each category."""
    return sales.promotion_summary(silver_lines(spark, data_dir))


def promotion_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, order count and revenue per promotion code."""
    return sales.promotion_code_revenue(silver_lines(spark, data_dir))


def gold_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute metrics for every combination of the four dashboard filters."""
    return sales.dashboard_cube(silver_lines(spark, data_dir))


def gold_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, revenue share and growth per category."""
    return trends.monthly_growth(silver_lines(spark, data_dir))


def gold_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day revenue and orders per category for every calendar day."""
    return trends.rolling_revenue(silver_lines(spark, data_dir))


def place_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by normalized state and city name."""
    return places.merge_spellings(silver_lines(spark, data_dir))


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs per category by net revenue."""
    return products.top_skus_per_category(silver_lines(spark, data_dir))


def sku_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by net revenue and compute the cumulative revenue share."""
    return products.revenue_concentration(silver_lines(spark, data_dir))


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that are frequently bought together."""
    return products.bought_together(silver_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relisted SKUs into products by their shared ASINs."""
    return products.identity_groups(silver_lines(spark, data_dir))


def amount_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median amount per category."""
    return amounts.mean_and_median(silver_lines(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose unit price is more than twice or less than half the SKU's median."""
    return amounts.mispriced_lines(silver_lines(spark, data_dir))


def amount_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sigma-clipped mean amount per category."""
    return amounts.clipped_mean(silver_lines(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th and 99th percentiles of amounts per state."""
    return amounts.percentiles_by_state(silver_lines(spark, data_dir))


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily HyperLogLog sketches and merge them to estimate orders by day, month, category and overall."""
    sketches_df = publish(
        sketches.build_order_sketches(silver_lines(spark, data_dir)),
        new_temp_path(spark, "order-sketches"),
    )
    return sketches.estimate_orders(sketches_df)


def _publish_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return publishing.publish_table(
        silver_lines(spark, data_dir), new_temp_path(spark, "gold"), name
    )
