"""Inspection and profiling of data loaded into Bronze."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tierflow.functions.parsing import is_decimal_text, is_integer_text
from tierflow.schema import ARRIVAL_ORDER
from tierflow.sources.tables import read_table

log = logging.getLogger(__name__)

PREVIEW_COLUMNS = (
    "index",
    "order_id",
    "date",
    "status",
    "qty",
    "amount",
    "ingest_timestamp",
    "source_file",
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def inspect_bronze(
    spark: SparkSession, bronze_path: str, num_rows: int = 5
) -> DataFrame:
    """Log the table's row count and schema, and return the latest ingested rows with total row and column counts."""
    bronze_df = read_table(spark, bronze_path)
    total_rows = bronze_df.count()
    log.info(
        "%s has %d rows\n%s", bronze_path, total_rows, bronze_df.schema.treeString()
    )
    latest_df = (
        bronze_df.select(*PREVIEW_COLUMNS)
        .orderBy(*[desc(name) for name in ARRIVAL_ORDER])
        .limit(num_rows)
    )
    return latest_df.withColumns(
        {
            "total_rows": lit(total_rows).cast("bigint"),
            "column_count": lit(len(bronze_df.columns)),
        }
    )


def count_value_types(
    df: DataFrame, columns: Sequence[str] = ("ship_postal_code", "qty", "amount")
) -> DataFrame:
    """Count the null, blank, integer, decimal and other values in string columns expected to be numeric."""
    value = trim("value")
    value_class = (
        when(value.isNull(), "null")
        .when(value == "", "blank")
        .when(is_integer_text(value), "integer")
        .when(is_decimal_text(value), "decimal")
        .otherwise("text")
    )
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", value_class.alias("value_class")).agg(
        count("*").alias("row_count")
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and approximate distinct counts per column in a single scan that shuffles only sketches."""

    def build_column_profile(name: str) -> Column:
        # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise ignore.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _HLL_LG_CONFIG_K)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null_count"),
            (count("*") - count(name)).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_unique"),
        )

    return df.agg(
        array(*map(build_column_profile, df.columns)).alias("columns")
    ).select(inline("columns"))


def frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("order_id", "sku", "ship_city"),
    min_support: float = 0.003,
) -> DataFrame:
    """Return the values estimated to make up at least `min_support` of each column's non-null values.

    Uses one frequent-items sketch per column to avoid shuffling all distinct values. With m counters, the error is
    at most 3.5 / m of the total count, so m is chosen to keep it within a tenth of the threshold.
    """
    max_items_tracked = round(35 / min_support)
    k = round(2 / min_support)

    def build_top_k_summary(name: str) -> Column:
        value = col(name).cast("string")
        top_k = call_function("approx_top_k", value, lit(k), lit(max_items_tracked))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            top_k.alias("top"),
        )

    return (
        df.agg(array(*map(build_top_k_summary, columns)).alias("columns"))
        .select(inline("columns"))
        .select("column_name", "filled", inline("top").alias("value", "approx_count"))
        .filter(
            isnotnull("value") & (col("approx_count") >= col("filled") * min_support)
        )
        .drop("filled")
    )
