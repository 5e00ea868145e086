"""Sales aggregates by order line dimensions. Null keys form their own group, and strings are compared exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    grouping_id,
    isnotnull,
    size,
    try_divide,
    when,
)

from tierflow.functions.measures import (
    line_count,
    round_money,
    money_sum,
    order_lines,
    percent,
    rate,
    rounded_sum,
    sum_or_zero,
    sum_where,
    total_qty,
    total_revenue,
    unique_orders,
)
from tierflow.functions.orders import (
    has_promotion,
    is_cancelled,
    is_shipped,
    promotion_codes,
    status_class,
)
from tierflow.operators.cubes import distinct_count_cube

DASHBOARD_FILTERS = ("category", "normalized_status", "fulfilment", "ship_state")


def aggregate_sales(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate revenue, units, distinct orders and order lines by the given dimensions."""
    return lines.groupBy(*dimensions).agg(
        total_revenue(), total_qty(), unique_orders(), order_lines()
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales by order date."""
    return aggregate_sales(lines, "date")


def category_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales by category. An order is counted in every category in which it has a line."""
    return aggregate_sales(lines, "category")


def status_fulfillment(lines: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by order status and fulfilment channel."""
    return lines.groupBy("status", "fulfilment").agg(unique_orders(), total_revenue())


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Return line count, revenue, units and average amount per category and size."""
    avg_amount = avg("amount").alias("avg_amount")
    return lines.groupBy("category", "size").agg(
        line_count(), total_revenue(), total_qty(), avg_amount
    )


def fulfilment_rates(lines: DataFrame) -> DataFrame:
    """Return shipped, unshipped and cancelled rates, based on order status, per channel and courier status."""
    return lines.groupBy("fulfilment", "courier_status").agg(
        line_count(),
        rate(is_shipped()).alias("shipped_rate"),
        rate(~is_shipped() & ~is_cancelled()).alias("unshipped_rate"),
        rate(is_cancelled()).alias("cancelled_rate"),
    )


def b2b_summary(lines: DataFrame) -> DataFrame:
    """Return sales metrics and revenue share per customer segment (B2B, B2C or Unknown)."""
    segment = (
        when(col("b2b"), "B2B")
        .when(~col("b2b"), "B2C")
        .otherwise("Unknown")
        .alias("segment")
    )
    segments_df = lines.groupBy(segment).agg(
        line_count(), total_revenue(), total_qty(), unique_orders()
    )
    # An unpartitioned window is safe here because there are at most three rows.
    overall_revenue = round_money(F.sum("total_revenue").over(Window.partitionBy()))
    return segments_df.withColumn(
        "revenue_pct", percent(col("total_revenue"), overall_revenue)
    )


def net_revenue(lines: DataFrame) -> DataFrame:
    """Return daily gross, cancelled, net and shipped revenue, with net units and orders."""
    return lines.groupBy("date").agg(
        rounded_sum("amount").alias("gross_revenue"),
        rounded_sum("amount", where=is_cancelled()).alias("cancelled_revenue"),
        rounded_sum("amount", where=~is_cancelled()).alias("net_revenue"),
        rounded_sum("amount", where=is_shipped()).alias("shipped_revenue"),
        sum_where(~is_cancelled(), "qty").alias("net_qty"),
        count_distinct(when(~is_cancelled(), col("order_id"))).alias("net_orders"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return one row per order with its totals and cancellation status (full, partial or none)."""
    cancelled_count = count_if(is_cancelled())
    cancellation = (
        when(cancelled_count == 0, "none")
        .when(cancelled_count == count("*"), "full")
        .otherwise("partial")
    )
    return (
        lines.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("date").alias("order_date"),
            line_count(),
            total_qty(),
            rounded_sum("amount").alias("gross_amount"),
            rounded_sum("amount", where=~is_cancelled()).alias("net_amount"),
            cancellation.alias("cancellation"),
        )
    )


def promotion_summary(lines: DataFrame) -> DataFrame:
    """Aggregate sales by category and promotion flag. Revenue and average amount exclude cancelled lines."""
    return lines.groupBy("category", has_promotion().alias("has_promotion")).agg(
        line_count(),
        rate(is_cancelled()).alias("cancelled_rate"),
        rounded_sum("amount", where=~is_cancelled()).alias("net_revenue"),
        avg(when(~is_cancelled(), col("amount"))).alias("avg_amount"),
    )


def promotion_code_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales by promotion code. `shared_revenue` splits each amount evenly across codes, so it is additive."""
    # With a plain explode, Spark would infer a filter for empty arrays that splits each long list two more times.
    exploded_df = (
        lines.withColumn("codes", promotion_codes())
        .withColumn("share", try_divide("amount", size("codes")))
        .withColumn("promotion_code", explode_outer("codes"))
        .filter(isnotnull("promotion_code"))
    )
    shared_revenue = money_sum("share").alias("shared_revenue")
    return exploded_df.groupBy("promotion_code").agg(
        line_count(), unique_orders(), total_revenue(), shared_revenue
    )


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Compute revenue, units and exact distinct order counts for every combination of the dashboard filters.

    `rolled_up` is a bitmask of the rolled-up dimensions, from 8 for category down to 1 for state. Sums are
    pre-aggregated at the finest grain, so the sixteen grouping sets expand aggregates rather than individual lines.
    """
    lines = lines.withColumn("normalized_status", status_class())
    sum_exprs = [money_sum("amount").alias("amount"), F.sum("qty").alias("qty")]
    preaggregated_df = lines.groupBy(*DASHBOARD_FILTERS).agg(*sum_exprs)
    cube_df = preaggregated_df.cube(*DASHBOARD_FILTERS).agg(
        grouping_id().alias("rolled_up"), *sum_exprs
    )
    order_counts_df = distinct_count_cube(
        lines, DASHBOARD_FILTERS, "order_id", "orders"
    )
    return (
        cube_df.unionByName(order_counts_df, allowMissingColumns=True)
        .groupBy(col("rolled_up").cast("int"), *DASHBOARD_FILTERS)
        .agg(total_revenue(), total_qty(), sum_or_zero("orders").alias("unique_orders"))
    )
