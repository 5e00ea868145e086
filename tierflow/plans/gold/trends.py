"""Revenue trends by category. Lines with a null date are excluded."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    when,
    year,
)

from tierflow.functions.measures import round_money, money_sum, percent, total_revenue
from tierflow.operators.calendars import fill_missing_dates


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return each category's monthly revenue, share of the month's total and growth over the prior calendar month."""
    monthly = (
        lines.filter(isnotnull("date"))
        .groupBy(
            "category",
            year("date").alias("order_year"),
            month("date").alias("order_month"),
        )
        .agg(total_revenue())
    )
    month_window = Window.partitionBy("order_year", "order_month")
    month_index = col("order_year") * 12 + col("order_month")
    prev_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    revenue = col("total_revenue")
    prev_revenue = col("previous_revenue")
    return (
        monthly.withColumn(
            "month_pct",
            percent(revenue, round_money(F.sum(revenue).over(month_window))),
        )
        .withColumn("previous_revenue", F.max(revenue).over(prev_month_window))
        .withColumn(
            "growth_pct",
            when(prev_revenue > 0, percent(revenue - prev_revenue, prev_revenue)),
        )
    )


def rolling_revenue(lines: DataFrame, days: int = 7) -> DataFrame:
    """Return revenue per category and calendar day, with rolling revenue and distinct orders over `days` days.

    Each order is counted on the last date it appears in the window. `stays_<offset>` counts a day's orders
    that do not reappear within `offset` days, so the exact distinct count is a sum of daily counts.
    This avoids exploding each line into every window that contains it.
    """
    next_date = lead("date").over(
        Window.partitionBy("category", "order_id").orderBy("date")
    )
    gap_days = when(
        isnotnull("order_id"), coalesce(datediff(next_date, "date"), lit(days))
    )
    daily = (
        lines.filter(isnotnull("date"))
        .groupBy("category", "order_id", "date")
        .agg(money_sum("amount").alias("amount"))
        .withColumn("gap", gap_days)
        .groupBy("category", "date")
        .agg(
            money_sum("amount").alias("amount"),
            *[
                count_if(col("gap") > offset).alias(f"stays_{offset}")
                for offset in range(days)
            ],
        )
    )
    date_window = Window.partitionBy("category").orderBy("date")
    rolling_orders = reduce(
        add,
        [lag(f"stays_{offset}", offset, 0).over(date_window) for offset in range(days)],
    )
    return fill_missing_dates(daily, "date", by=["category"]).select(
        "category",
        "date",
        round_money("amount").alias("day_revenue"),
        round_money(F.sum("amount").over(date_window.rowsBetween(1 - days, 0))).alias(
            f"revenue_{days}d"
        ),
        rolling_orders.alias(f"orders_{days}d"),
    )
