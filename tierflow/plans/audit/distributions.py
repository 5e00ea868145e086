"""Value distributions of individual columns. Nulls are excluded."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stddev_samp,
)

from tierflow.functions.measures import sum_or_zero
from tierflow.operators.running import exact_quantiles
from tierflow.plans.audit.tallies import Aggregator
from tierflow.sources.workspace import measure

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bin width as a fraction of the bandwidth. Replacing a bin's values with their mean changes the density by under 0.1%.
_BIN_WIDTH = 0.01
# Kernel cutoff in bandwidths. Beyond this, the Gaussian kernel is below 1e-21 of its peak.
_KERNEL_RADIUS = 10


def value_counts(
    tally: Aggregator, columns: Sequence[str] = ("status", "category", "size")
) -> DataFrame:
    """Count rows per value of each string column, most frequent first."""
    return _count_column_values(tally, columns, "string").orderBy(
        "column_name", desc("row_count"), "value"
    )


def describe_numbers(
    tally: Aggregator, columns: Sequence[str] = ("qty", "amount")
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    counts_df = _count_column_values(tally, columns, "double")
    quantiles = {"min_value": 0, **QUARTILES, "max_value": 1}
    stats_df = exact_quantiles(
        counts_df,
        ["column_name"],
        "value",
        quantiles,
        weight="row_count",
        with_deviation=True,
    )
    all_columns_df = counts_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(columns)))
    )
    summary_df = (
        all_columns_df.toDF("column_name")
        .join(stats_df, "column_name", "left")
        .fillna({"value_count": 0})
    )
    return summary_df.select("column_name", "value_count", "mean", "std", *quantiles)


def histogram(tally: Aggregator, column: str = "amount", bins: int = 40) -> DataFrame:
    """Count rows in `bins` equal-width bins between the minimum and maximum value, including empty bins."""
    measured = measure(
        _count_column_values(tally, [column], "double"),
        low=F.min("value"),
        high=F.max("value"),
    )
    low = measured.figures["low"]
    high = measured.figures["high"]
    if low is None:
        return _create_empty_df(
            measured.rows,
            bin="int",
            bin_start="double",
            bin_end="double",
            row_count="bigint",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / bins

    bin_index = least(floor((col("value") - low) / bin_width), lit(bins - 1))
    counts_df = _sum_weights_by_bin(
        measured.rows.select(
            bin_index.alias("place"), col("row_count").alias("weight")
        ),
        bins,
    )
    return counts_df.select(
        col("place").alias("bin"),
        (col("place") * bin_width + low).alias("bin_start"),
        ((col("place") + 1) * bin_width + low).alias("bin_end"),
        col("weight").alias("row_count"),
    )


def density_curve(
    df: DataFrame, column: str = "amount", num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points, using Scott's rule for the bandwidth.

    Values are not sampled. They are pre-aggregated into bins much narrower than the kernel, and each bin contributes
    to the points within the kernel radius, so the kernel is evaluated per bin instead of per row.
    """
    value = col("value")
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    count, low, high, stddev = values_df.agg(
        F.count("*"), F.min(value), F.max(value), stddev_samp(value)
    ).first()
    if low == high:
        return _create_empty_df(df, point="int", **{column: "double"}, density="double")
    bandwidth = stddev * count**-0.2
    step = (high - low) / (num_points - 1)

    bins_df = values_df.groupBy(floor((value - low) / (bandwidth * _BIN_WIDTH))).agg(
        avg(value - low).alias("centre"), (F.count("*") / count).alias("share")
    )
    centre = col("centre")
    radius = bandwidth * _KERNEL_RADIUS
    first_point = greatest(floor((centre - radius) / step), lit(0))
    last_point = least(ceil((centre + radius) / step), lit(num_points - 1))
    distance = (col("place") * step - centre) / bandwidth
    kernel = exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    weights_df = bins_df.withColumn(
        "place", explode(sequence(first_point, last_point))
    ).withColumn("weight", kernel * col("share"))
    return _sum_weights_by_bin(weights_df, num_points).select(
        col("place").alias("point"),
        (col("place") * step + low).alias(column),
        col("weight").alias("density"),
    )


def _count_column_values(
    tally: Aggregator, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Return the `row_count` for each `column_name` and non-null `value`."""
    count_dfs = [
        tally(name).select(lit(name), col(name).cast(value_type), "row_count")
        for name in columns
    ]
    return (
        reduce(DataFrame.union, count_dfs)
        .toDF("column_name", "value", "row_count")
        .filter(isnotnull("value"))
    )


def _sum_weights_by_bin(weights_df: DataFrame, num_bins: int) -> DataFrame:
    """Sum `weight` for each bin index (`place`) in [0, num_bins), filling empty bins with 0."""
    all_bins_df = weights_df.sparkSession.range(0, num_bins, numPartitions=1).toDF(
        "place"
    )
    padded_df = weights_df.select("place", "weight").unionByName(
        all_bins_df, allowMissingColumns=True
    )
    return padded_df.groupBy(col("place").cast("int")).agg(
        sum_or_zero("weight").alias("weight")
    )


def _create_empty_df(df: DataFrame, /, **dtypes: str) -> DataFrame:
    return df.sparkSession.range(0).select(
        *[lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    )
