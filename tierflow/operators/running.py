"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from tierflow.sources.workspace import materialize

RANGE_ID_COLUMN = "_range"


def partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order` into roughly equal partitions, with the partition id in RANGE_ID_COLUMN.

    Spark samples the range boundaries randomly, so the result is checkpointed to keep them stable across task retries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def running_totals(
    rows: DataFrame,
    order: Sequence[Column],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` (up to and including the current row) and `total_<name>` for each value column.

    A plain window would sort an entire group in one task. Instead, each range partition is summed independently
    and then offset by the total of the preceding ranges. `order` must be unique within a group.
    """
    partitioned = partition_by_range(rows, [*by, *order]).withColumn(
        "_piece", struct(*by, RANGE_ID_COLUMN)
    )

    # One row per group and range, so a group has at most one row per shuffle partition.
    subtotals = partitioned.groupBy("_piece").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    group_window = Window.partitionBy(*[col("_piece")[name] for name in by])
    preceding_window = group_window.orderBy(col("_piece")[RANGE_ID_COLUMN]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_piece",
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols],
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, "_piece")
        .withColumns(running_cols)
        .drop("_piece", RANGE_ID_COLUMN)
    )


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    with_deviation: bool = False,
) -> DataFrame:
    """Compute `value_count`, `mean` and one column per named quantile over each group's non-null values.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. Spark's built-in exact
    percentile holds all of a group's distinct values in one buffer; this function computes value frequencies and
    locates the positions in their cumulative count. `weight` names an optional column of frequency weights.
    `with_deviation` adds the sample standard deviation as `std`.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(frequency.alias("copies"))
    )
    counts = counts.withColumn("sum", col(value_col) * col("copies"))
    cumulative = running_totals(counts, [col(value_col)], ["copies", "sum"], by)

    def interpolate_quantile(p: float) -> Column:
        position = (col("total_copies") - 1) * float(p)
        lower = F.min(when(col("running_copies") > floor(position), col(value_col)))
        upper = F.min(when(col("running_copies") > ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position % 1)

    sum_of_squares = F.sum(
        col("copies") * (col(value_col) - col("total_sum") / col("total_copies")) ** 2
    )
    std_cols = (
        [sqrt(try_divide(sum_of_squares, F.sum("copies") - 1)).alias("std")]
        if with_deviation
        else []
    )
    return cumulative.groupBy(*by).agg(
        F.sum("copies").alias("value_count"),
        (F.sum("sum") / F.sum("copies")).alias("mean"),
        *std_cols,
        *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()],
    )
