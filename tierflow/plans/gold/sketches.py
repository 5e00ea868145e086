"""Approximate distinct order counts for any period from stored HyperLogLog sketches, without rescanning Silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from tierflow.functions.measures import line_count, sum_or_zero

# A sketch of 2 ** 14 registers takes at most 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_order_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact line count and a HyperLogLog sketch of order IDs per date and category."""
    # Hash order IDs so that an empty ID is counted; the sketch ignores empty strings.
    order_hash = when(isnotnull("order_id"), xxhash64("order_id"))
    return lines.groupBy("date", "category").agg(
        line_count(), hll_sketch_agg(order_hash, HLL_LG_CONFIG_K).alias("orders")
    )


def estimate_orders(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches from `build_order_sketches` to estimate distinct orders by day, month, category and overall."""
    agg_exprs = [
        sum_or_zero("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    ]
    level = (
        when(grouping("date") == 0, "day")
        .when(grouping("month") == 0, "month")
        .otherwise("category")
    )
    subtotals_df = (
        sketches_df.withColumn("month", trunc("date", "month"))
        .groupingSets(
            [("date",), ("month",), ("category",)], "date", "month", "category"
        )
        .agg(level.alias("level"), *agg_exprs)
    )
    total_df = sketches_df.agg(lit("total").alias("level"), *agg_exprs)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "level",
        coalesce("date", "month").alias("period_start"),
        "category",
        "line_count",
        "approx_orders",
    )
