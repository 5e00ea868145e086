"""Column profiling and missing value reports. Empty strings count as values, not as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tierflow.functions.measures import percent, sum_or_zero, sum_where


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and exact non-null, null and distinct counts.

    Uses a single aggregation by column and value, which partitions evenly even for a column of unique IDs.
    """

    def cast_to_string(field: StructField) -> Column:
        # Add zero to normalize -0.0 to 0.0; they are equal but cast to different strings.
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return (col(field.name) + 0 if is_float else col(field.name)).cast("string")

    unpivoted_df = df.select(
        posexplode(array(*map(cast_to_string, df.schema))).alias("offset", "value")
    )
    value_counts_df = unpivoted_df.groupBy("offset", "value").agg(
        count("*").alias("rows")
    )
    all_columns_df = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "offset"
    )

    names, types = zip(*df.dtypes)
    non_null_count = sum_where(isnotnull("value"), "rows")
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(col("offset").cast("int"))
        .agg(
            non_null_count.alias("non_null_count"),
            (sum_or_zero("rows") - non_null_count).alias("null_count"),
            count("value").alias("unique_count"),
        )
        .select(
            get(lit(list(names)), "offset").alias("column_name"),
            (col("offset") + 1).alias("position"),
            get(lit(list(types)), "offset").alias("data_type"),
            "non_null_count",
            "null_count",
            "unique_count",
        )
    )


def count_nulls_by_group(
    df: DataFrame, groups: Sequence[str] = ("fulfilment",)
) -> DataFrame:
    """Count nulls per group in each non-grouping column, to distinguish group-specific nulls from data loss."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("missing_count"),
        )
        for name in df.columns
        if name not in groups
    ]
    counts_df = df.groupBy(*groups).agg(
        count("*").alias("row_count"), array(*null_counts).alias("columns")
    )
    per_column_df = counts_df.select("*", inline("columns"))
    return per_column_df.select(
        *groups, "column_name", "row_count", "missing_count", _missing_pct()
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, highest null count first."""
    return _rank_by_missing_count(count_nulls_by_group(df, groups=[]))


def missing_values_in_profile(profile_df: DataFrame) -> DataFrame:
    """Derive the `missing_values` report from `profile_columns` output, avoiding a second scan of all columns."""
    null_count = col("null_count")
    return _rank_by_missing_count(
        profile_df.withColumns(
            {
                "missing_count": null_count,
                "row_count": null_count + col("non_null_count"),
            }
        )
    )


def missing_amounts_by_status(export_df: DataFrame) -> DataFrame:
    """Count null amounts per status, highest count first. Nulls are only acceptable for cancelled orders."""
    counts_df = (
        export_df.filter(isnull("amount"))
        .groupBy("status")
        .agg(count("*").alias("missing_rows"))
    )
    return counts_df.orderBy(desc("missing_rows"), "status")


def _missing_pct() -> Column:
    return percent(col("missing_count"), col("row_count")).alias("missing_pct")


def _rank_by_missing_count(counts_df: DataFrame) -> DataFrame:
    missing_df = counts_df.filter(col("missing_count") > 0).select(
        "column_name", "missing_count", _missing_pct()
    )
    return missing_df.orderBy(desc("missing_count"), "column_name")
