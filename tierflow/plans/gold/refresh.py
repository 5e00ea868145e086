"""Incrementally refresh published Gold tables from changed Silver rows.

Each table records its source Silver version, and a refresh applies all changes since that version. Refreshes are
idempotent, can be skipped or interrupted at any point, and can follow any number of merges, deletes or restores.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tierflow.functions.measures import (
    line_count,
    round_money,
    money_sum,
    unique_orders,
)
from tierflow.plans.gold.sales import daily_revenue
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import publish, read_published_metadata
from tierflow.sources.versions import Version, VersionedTable

SILVER_VERSION = "silver_version"

_STATUS_GROUP = ("status", "fulfilment")


def refresh_daily_revenue(silver: VersionedTable, gold_path: str) -> DataFrame:
    """Recompute only dates with changed rows. `silver_version` is the version each date was last computed from."""

    def build(lines: DataFrame, source_version: Version) -> DataFrame:
        return daily_revenue(lines).withColumn(
            SILVER_VERSION, lit(source_version.number)
        )

    def update(
        existing_df: DataFrame, old_version: Version, new_version: Version
    ) -> DataFrame:
        columns = [*LINE_KEY, *ARRIVAL_ORDER, "date", "qty", "amount"]
        net_changes_df = (
            _get_signed_changes(silver, old_version, new_version, columns)
            .groupBy(*columns)
            .agg(F.sum("sign").alias("gained"))
        )
        # Distinct dates are few enough to collect. Filtering on literals lets the scan prune other dates' row groups.
        dates = [
            row.date
            for row in net_changes_df.filter(col("gained") != 0)
            .select("date")
            .distinct()
            .collect()
        ]
        is_affected = col("date").isin([day for day in dates if day]) | (
            isnull("date") & lit(None in dates)
        )
        recomputed_df = build(silver.scan(new_version).filter(is_affected), new_version)
        return existing_df.filter(~is_affected.eqNullSafe(True)).unionByName(
            recomputed_df
        )

    return _refresh_table(silver, gold_path, build, update)


def refresh_status_fulfillment(silver: VersionedTable, gold_path: str) -> DataFrame:
    """Incrementally update the aggregates by status and fulfilment channel, dropping groups that become empty.

    The groups are heavily skewed, so recomputing the affected ones would amount to a full rebuild. Every metric is
    additive across orders, so each changed order's old contribution is subtracted and its new one added instead.
    """

    def with_rounded_revenue(df: DataFrame) -> DataFrame:
        return df.withColumn("total_revenue", round_money("unrounded_revenue"))

    def aggregate_metrics(lines: DataFrame, *extra_keys: str) -> DataFrame:
        revenue = money_sum("amount").alias("unrounded_revenue")
        return lines.groupBy(*_STATUS_GROUP, *extra_keys).agg(
            line_count(), unique_orders(), revenue
        )

    def update(
        existing_df: DataFrame, old_version: Version, new_version: Version
    ) -> DataFrame:
        changes_df = _get_signed_changes(
            silver,
            old_version,
            new_version,
            [*_STATUS_GROUP, "order_id", "amount"],
            by=["order_id"],
        )
        signed_df = (
            existing_df.drop("total_revenue")
            .withColumn("sign", lit(1))
            .unionByName(aggregate_metrics(changes_df, "sign"))
        )
        updated_df = signed_df.groupBy(*_STATUS_GROUP).agg(
            *[
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("line_count", "unique_orders")
            ],
            money_sum(col("sign") * col("unrounded_revenue")).alias(
                "unrounded_revenue"
            ),
        )
        return with_rounded_revenue(updated_df.filter(col("line_count") > 0))

    return _refresh_table(
        silver,
        gold_path,
        lambda lines, _: with_rounded_revenue(aggregate_metrics(lines)),
        update,
    )


def _refresh_table(
    silver: VersionedTable,
    gold_path: str,
    build: Callable[[DataFrame, Version], DataFrame],
    update: Callable[[DataFrame, Version, Version], DataFrame],
) -> DataFrame:
    """Build the table on its first refresh, or update it if the Silver version has changed, and read it back."""
    source_version = silver.version()
    metadata = read_published_metadata(silver.spark, gold_path)
    if metadata is None or SILVER_VERSION not in metadata.notes:
        gold_df = build(silver.scan(source_version), source_version)
    else:
        gold_df = metadata.read(silver.spark, gold_path)
        if metadata.notes[SILVER_VERSION] == source_version.number:
            return gold_df
        gold_df = update(
            gold_df, silver.version(metadata.notes[SILVER_VERSION]), source_version
        )
    layout = (
        metadata.layout
        if metadata
        else Layout(file_format=source_version.layout.file_format)
    )
    return publish(gold_df, gold_path, layout, {SILVER_VERSION: source_version.number})


def _get_signed_changes(
    silver: VersionedTable,
    old_version: Version,
    new_version: Version,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the pre-images (`sign` = -1) and post-images (`sign` = 1) of rows that may have changed."""
    before_df, after_df = silver.changes(old_version, new_version, columns, by)
    return before_df.withColumn("sign", lit(-1)).unionByName(
        after_df.withColumn("sign", lit(1))
    )
