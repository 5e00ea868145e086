"""Time travel queries and version diffs for Silver."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    when,
)

from tierflow.functions.measures import rounded_sum, total_revenue, unique_orders
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.versions import VersionedTable


def table_totals(lines_df: DataFrame) -> DataFrame:
    """Return a single row with the row count and total revenue, for comparing table states."""
    return lines_df.agg(
        count("*").alias("row_count"), rounded_sum("amount").alias("total_revenue")
    )


def category_totals_by_version(
    silver: VersionedTable, version_numbers: Iterable[int]
) -> DataFrame:
    """Return the row count, distinct orders and revenue per category for each of the given versions."""
    version_dfs = [
        silver.read(number).withColumn("version", lit(number))
        for number in version_numbers
    ]
    return (
        reduce(DataFrame.unionByName, version_dfs)
        .groupBy("version", "category")
        .agg(count("*").alias("row_count"), unique_orders(), total_revenue())
    )


def category_totals_as_of(
    silver: VersionedTable, timestamps: Mapping[str, datetime]
) -> DataFrame:
    """Return category totals as of each timestamp, with its label in `read_at`. Each version is read only once."""
    version_by_label = {
        label: silver.version_at(timestamp).number
        for label, timestamp in timestamps.items()
    }
    labels = array_compact(
        array(
            *[
                when(col("version") == number, label)
                for label, number in version_by_label.items()
            ]
        )
    )
    totals_df = category_totals_by_version(
        silver, sorted(set(version_by_label.values()))
    )
    return totals_df.select(
        explode(labels).alias("read_at"), "category", "version", *totals_df.columns[2:]
    )


def diff_versions(
    silver: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return the lines inserted, updated or deleted between two versions. Lines unaffected by merges are skipped."""
    return diff_lines(
        *silver.changes(silver.version(old_version), silver.version(new_version))
    )


def diff_lines(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed order line, with the names of its changed columns.

    If either side has duplicate keys, the latest row for each key is compared.
    """
    compared_cols = sorted(name for name in old_df.columns if name not in LINE_KEY)
    row_struct = struct(
        *ARRIVAL_ORDER, *[name for name in compared_cols if name not in ARRIVAL_ORDER]
    )
    combined_df = old_df.select(*LINE_KEY, row_struct.alias("old")).unionByName(
        new_df.select(*LINE_KEY, row_struct.alias("new")), allowMissingColumns=True
    )
    pairs_df = combined_df.groupBy(*LINE_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in compared_cols]
    )
    return pairs_df.filter(~old.eqNullSafe(new)).select(
        *LINE_KEY,
        change_type.alias("change_type"),
        when(change_type == "updated", changed_cols).alias("changed_columns"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        old["amount"].alias("old_amount"),
        new["amount"].alias("new_amount"),
    )
