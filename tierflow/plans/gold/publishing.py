"""Publish Gold tables under a common directory and verify each write by reading it back."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tierflow.functions.measures import rounded_sum, sum_or_zero, unique_orders
from tierflow.plans.gold import places, sales
from tierflow.plans.silver.cleaning import normalize_for_storage
from tierflow.plans.silver.rebuild import SILVER_LAYOUT
from tierflow.session import run_concurrently
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import has_uncompacted_changes, publish, read_table
from tierflow.sources.workspace import held_on_disk

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldTable:
    """A Gold table's build function, required Silver `columns` and display order. Stored files are unordered."""

    build: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    sort_by: Sequence[str]
    ascending: bool = True


_SALES_COLUMNS = ("order_id", "qty", "amount")

GOLD_TABLES = {
    "daily_revenue": GoldTable(
        sales.daily_revenue, ["date", *_SALES_COLUMNS], ["date"]
    ),
    "category_revenue": GoldTable(
        sales.category_revenue,
        ["category", *_SALES_COLUMNS],
        ["total_revenue"],
        ascending=False,
    ),
    "status_fulfillment": GoldTable(
        sales.status_fulfillment,
        ["status", "fulfilment", "order_id", "amount"],
        ["status", "fulfilment"],
    ),
    "sales_by_category": GoldTable(
        sales.sales_by_category,
        ["category", "size", "qty", "amount"],
        ["category", "size"],
    ),
    "sales_by_state": GoldTable(
        places.sales_by_state,
        ["ship_state", "ship_city", "order_id", "amount"],
        ["ship_state", "ship_city"],
    ),
    "fulfilment_status": GoldTable(
        sales.fulfilment_rates,
        ["fulfilment", "courier_status", "status"],
        ["fulfilment", "courier_status"],
    ),
    "b2b_summary": GoldTable(sales.b2b_summary, ["b2b", *_SALES_COLUMNS], ["segment"]),
}
CORE_TABLES = ("daily_revenue", "category_revenue", "status_fulfillment")


def publish_table(
    lines: DataFrame, gold_path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite one of GOLD_TABLES, verify its row count and return the published table in display order."""
    table = GOLD_TABLES[name]
    published_df = publish(
        table.build(lines), f"{gold_path}/{name}", Layout(file_format=file_format)
    )
    return published_df.orderBy(*table.sort_by, ascending=table.ascending)


def publish_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    names: Sequence[str] = CORE_TABLES,
    file_format: str = "parquet",
    preview_rows: int = 5,
) -> dict[str, DataFrame]:
    """Publish Gold tables concurrently from a single Silver version and log a preview of each.

    Snapshots are not cached: each table reads at most four narrow columns, so rescanning is cheaper. Applying
    uncompacted changes requires joins and a second scan, so that result is persisted once for all tables.
    """
    columns = dict.fromkeys(
        column for name in names for column in GOLD_TABLES[name].columns
    )
    silver_df = read_table(spark, silver_path).select(*columns)
    persist_context = (
        held_on_disk
        if len(names) > 1 and has_uncompacted_changes(spark, silver_path)
        else nullcontext
    )

    def publish_and_preview(lines: DataFrame, name: str) -> DataFrame:
        published_df = publish_table(lines, gold_path, name, file_format)
        log.info(
            "%s begins with\n%s",
            name,
            "\n".join(str(row.asDict()) for row in published_df.take(preview_rows)),
        )
        return published_df

    with persist_context(silver_df) as lines:
        return dict(
            zip(
                names,
                run_concurrently(spark, partial(publish_and_preview, lines), names),
            )
        )


def publish_open_tables(
    lines: DataFrame, root: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish `lines` as a plain `silver` table, plus the core Gold tables built from it, for external readers.

    Returns the `control_totals` of all four tables, read by path and format alone as an external tool would.
    """
    spark = lines.sparkSession
    publish(
        normalize_for_storage(lines),
        f"{root}/silver",
        replace(SILVER_LAYOUT, file_format=file_format),
    )
    publish_gold(spark, f"{root}/silver", root, file_format=file_format)

    silver_df, *gold_dfs = (
        spark.read.load(f"{root}/{name}", file_format)
        for name in ("silver", *CORE_TABLES)
    )
    silver_totals_df = silver_df.agg(
        lit("silver"), count("*"), rounded_sum("amount"), unique_orders()
    )
    return control_totals(dict(zip(CORE_TABLES, gold_dfs))).union(silver_totals_df)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, revenue and order totals per table. Revenue reconciles because every table covers all lines."""
    agg_exprs = [
        count("*").alias("row_count"),
        rounded_sum("total_revenue").alias("revenue_sum"),
        sum_or_zero("unique_orders").alias("orders_sum"),
    ]
    return union_tables({name: df.agg(*agg_exprs) for name, df in tables.items()})


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding a `table_name` column and filling missing columns with null."""
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
