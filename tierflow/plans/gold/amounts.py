"""Summary statistics and outlier detection for order line amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
)

from tierflow.functions.measures import line_count
from tierflow.operators.joins import join_group_stats, broadcast_if_small, join_on_keys
from tierflow.operators.running import exact_quantiles
from tierflow.sources.workspace import materialize, measure

# Tolerance that prevents floating-point error from clipping a category whose amounts are all equal.
_CLIP_MARGIN = 0.000001

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def mean_and_median(lines: DataFrame) -> DataFrame:
    """Return the mean and exact median amount per category. The median is robust to outliers."""
    stats_df = exact_quantiles(lines, ["category"], "amount", {"median_amount": 0.5})
    return stats_df.withColumnsRenamed(
        {"value_count": "line_count", "mean": "mean_amount"}
    )


def mispriced_lines(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return lines whose ratio of unit price to the SKU's exact median is outside [1 / `factor`, `factor`]."""
    unit_prices_df = lines.filter(
        isnotnull("sku") & (col("qty") > 0) & (col("amount") > 0)
    ).select(
        "index", "order_id", "sku", try_divide("amount", "qty").alias("unit_price")
    )
    medians_df = exact_quantiles(
        unit_prices_df, ["sku"], "unit_price", {"median_price": 0.5}
    ).drop("mean")
    joined_df = join_group_stats(
        unit_prices_df, medians_df, ["sku"], "value_count"
    ).drop("value_count")
    price_ratio = F.round(try_divide("unit_price", "median_price"), 6)
    return joined_df.filter(~price_ratio.between(1 / factor, factor))


def percentiles_by_state(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate amount percentiles per shipping state, using one bounded-size sketch per state."""
    estimates = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    state_stats_df = lines.groupBy("ship_state").agg(
        line_count(),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded_df = state_stats_df.select(
        "*", explode("estimates").alias("percentile", "approx_amount")
    )
    return exploded_df.select("ship_state", "percentile", "line_count", "approx_amount")


def clipped_mean(lines: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return the sigma-clipped mean of positive amounts per category, iterating until no outliers remain.

    An outlier is more than `deviations` standard deviations from the mean of the remaining amounts. The input
    is scanned once; each iteration processes only the distinct amounts of categories that have not converged.
    """
    amount = col("amount")
    amount_counts_df = materialize(
        lines.filter(amount > 0)
        .groupBy("category", "amount")
        .agg(count("*").alias("copies"))
    )

    def is_outlier(value: Column) -> Column:
        return (
            F.abs(value - col("clipped_mean"))
            > col("deviation") * deviations + _CLIP_MARGIN
        )

    has_outliers = is_outlier(col("min_kept")) | is_outlier(col("max_kept"))
    is_inlier = amount.between(col("min_kept"), col("max_kept")) & ~is_outlier(amount)

    iteration = 0
    stats_df = _summarize_clipped_amounts(_with_category_mode(amount_counts_df), 0)
    while True:
        state = measure(stats_df, unsettled=count_if(has_outliers))
        if not state.figures["unsettled"]:
            return state.rows.drop("origin", "deviation")
        iteration += 1
        inliers_df = join_on_keys(
            amount_counts_df,
            broadcast_if_small(state).filter(has_outliers),
            ["category"],
        ).filter(is_inlier)
        # Rebalance so that the union does not increase the partition count on every iteration.
        stats_df = (
            state.rows.filter(~has_outliers)
            .unionByName(_summarize_clipped_amounts(inliers_df, iteration))
            .hint("rebalance")
        )


def _with_category_mode(amount_counts_df: DataFrame) -> DataFrame:
    """Add each category's `line_count`, and its most common amount as `origin`."""
    modes_df = amount_counts_df.groupBy("category").agg(
        min_by("amount", struct(-col("copies"), "amount")).alias("origin"),
        F.sum("copies").alias("line_count"),
        count("*").alias("amounts"),
    )
    return join_group_stats(amount_counts_df, modes_df, ["category"], "amounts")


def _summarize_clipped_amounts(
    amount_counts_df: DataFrame, iteration: int
) -> DataFrame:
    """Compute category statistics for one iteration, shifting by `origin` for a numerically stable variance."""
    offset = col("amount") - col("origin")
    frequency = col("copies")
    mean_offset = F.sum(offset * frequency) / F.sum(frequency)
    mean_square = F.sum(offset * offset * frequency) / F.sum(frequency)
    return amount_counts_df.groupBy("category", "origin", "line_count").agg(
        F.sum(frequency).alias("kept_lines"),
        lit(iteration).alias("rounds"),
        (col("origin") + mean_offset).alias("clipped_mean"),
        F.min("amount").alias("min_kept"),
        F.max("amount").alias("max_kept"),
        sqrt(greatest(mean_square - mean_offset * mean_offset, lit(0.0))).alias(
            "deviation"
        ),
    )
