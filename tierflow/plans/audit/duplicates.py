"""Duplicate row and key detection, for choosing and validating a deduplication key. Comparisons are null-safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    spark_partition_id,
    xxhash64,
)

from tierflow.functions.measures import sum_where
from tierflow.operators.cubes import grouping_id
from tierflow.operators.joins import join_group_stats
from tierflow.schema import LINE_KEY

CANDIDATE_KEYS = {
    "order_sku": ("order_id", "sku"),
    "order_asin": ("order_id", "asin"),
    "order_sku_date": ("order_id", "sku", "date"),
}
LISTED_COLUMNS = (
    "index",
    "order_id",
    "sku",
    "asin",
    "date",
    "status",
    "courier_status",
    "qty",
    "amount",
)


def count_duplicates(
    export_df: DataFrame, keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count the rows that deduplication would remove, by entire row ('full_row') and by each candidate key.

    Uses grouping sets to check all keys in a single scan.
    """
    checks = {"full_row": ("index", *LINE_KEY, "_digest"), **keys}
    key_columns = list(dict.fromkeys(name for key in checks.values() for name in key))
    grouped = export_df.withColumn("_digest", _digest(export_df.columns)).groupingSets(
        list(checks.values()), *key_columns
    )
    counts_df = grouped.agg(
        F.grouping_id().alias("level"), (count("*") - 1).alias("surplus")
    )
    totals = [
        sum_where(col("level") == grouping_id(key, key_columns), "surplus")
        for key in checks.values()
    ]
    return (
        counts_df.agg(*totals)
        .toDF(*checks)
        .unpivot([], list(checks), "check_name", "duplicate_count")
    )


def list_duplicates(export_df: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return all rows with a duplicate key, sorted by key, with the row count per key in `key_rows`."""
    duplicate_keys_df = (
        export_df.groupBy(*key)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") > 1)
    )
    duplicates_df = join_group_stats(export_df, duplicate_keys_df, key, "key_rows")
    # Sorting by partition ID last lets range partitioning split a hot key, even when its rows are identical.
    sorted_df = duplicates_df.orderBy(
        *[asc_nulls_last(name) for name in key], "index", spark_partition_id()
    )
    return sorted_df.select(*LISTED_COLUMNS, "key_rows")


def _digest(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, used to avoid shuffling wide columns.

    The hash is used alongside the record index and key, so it only needs to distinguish different exports of the
    same record. Null flags are included because xxhash64 skips nulls.
    """
    return xxhash64(*columns, *[isnull(name) for name in columns])
