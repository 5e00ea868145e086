"""Incrementally update Silver and Gold tables from a stream instead of rebuilding them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tierflow.errors import ConfigurationError
from tierflow.functions.measures import round_money, money_sum, sum_or_zero
from tierflow.plans.gold.refresh import refresh_status_fulfillment
from tierflow.plans.silver.cleaning import clean_rows
from tierflow.plans.silver.compaction import compact_if_needed
from tierflow.plans.silver.merging import merge_lines
from tierflow.plans.silver.rebuild import SILVER_LAYOUT
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.versions import VersionedTable
from tierflow.streaming.dedup import deduplicate_keys
from tierflow.streaming.running import (
    CommitMetadata,
    make_idempotent_writer,
    run_stateful_stream,
    run_stream,
)


def maintain_silver(
    bronze: DataFrame, silver: VersionedTable, checkpoint: str, every: str | None = None
) -> None:
    """Clean each Bronze micro-batch and upsert it into Silver. The merge is idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_lines(silver, clean_rows(batch_df))
        compact_if_needed(silver)

    silver.create_if_absent(
        clean_rows(bronze).schema, SILVER_LAYOUT, LINE_KEY, ARRIVAL_ORDER
    )
    run_stream(bronze, process_batch, checkpoint, every)


def maintain_status_fulfillment(
    updates: DataFrame,
    silver: VersionedTable,
    gold_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Upsert each batch of cleaned updates into Silver, then refresh the Gold status table for the affected orders."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_lines(silver, batch_df)
        refresh_status_fulfillment(silver, gold_path)
        compact_if_needed(silver)

    refresh_status_fulfillment(silver, gold_path)
    run_stream(updates, process_batch, checkpoint, every)


def maintain_daily_revenue(
    lines: DataFrame,
    daily: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Add each micro-batch of new, cleaned order lines to the stored daily aggregates.

    Spark does not support exact distinct counts on a stream. Orders are instead deduplicated per day in the state
    store, which makes the distinct count additive like the other metrics. Earlier lines are never rescanned.
    """
    sales_df = lines.select(
        "date",
        col("amount").alias("unrounded_revenue"),
        col("qty").alias("total_qty"),
        isnotnull("order_id").cast("int").alias("order_lines"),
    )
    new_orders_df = deduplicate_keys(
        lines.filter(isnotnull("order_id")), ["date", "order_id"]
    )
    increments_df = sales_df.unionByName(
        new_orders_df.select("date", lit(1).alias("unique_orders")),
        allowMissingColumns=True,
    )

    def update_daily_totals(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        base_version = daily.folders.latest()
        if base_version and base_version.notes.keys() != metadata.keys():
            raise ConfigurationError(
                f"{daily.path} was not written by this job, and rows would count twice"
            )
        combined_df = (
            batch_df.unionByName(daily.scan(base_version), allowMissingColumns=True)
            if base_version
            else batch_df
        )
        daily_totals_df = combined_df.groupBy("date").agg(
            round_money(money_sum("unrounded_revenue")).alias("total_revenue"),
            F.sum("total_qty").alias("total_qty"),
            sum_or_zero("unique_orders").alias("unique_orders"),
            F.sum("order_lines").alias("order_lines"),
            money_sum("unrounded_revenue").alias("unrounded_revenue"),
        )
        daily.overwrite(daily_totals_df, notes=metadata)

    run_stateful_stream(
        increments_df,
        make_idempotent_writer(daily, "daily revenue", update_daily_totals),
        checkpoint,
        every,
        state_partitions,
    )
