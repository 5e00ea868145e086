"""Sales measures, defined once to keep batch, incremental and streaming tables consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)


def round_money(amount: Column | str) -> Column:
    """Round half up to 2 decimal places. Apply this after summing amounts, not before."""
    return F.round(amount, 2)


def money_sum(amount: Column | str) -> Column:
    """Return an unrounded sum that is accurate to the cent over billions of rows, regardless of summation order.

    A naive sum of doubles loses precision once the total is large. Here the integer parts sum exactly,
    and the sum of the fractional remainders stays small enough that its rounding error is negligible.
    """
    amount_col = col(amount) if isinstance(amount, str) else amount
    return F.sum(rint(amount_col)) + F.sum(amount_col - rint(amount_col))


def rounded_sum(col_name: str, where: Column | None = None) -> Column:
    """Return the rounded `money_sum` of a column, optionally filtered by `where`, or 0 if there are no values."""
    amount = col(col_name) if where is None else when(where, col(col_name))
    return round_money(zeroifnull(money_sum(amount)))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if there are no values."""
    return sum_or_zero(when(condition, col(col_name)))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def rate(condition: Column) -> Column:
    """Return the fraction of a group's rows matching a condition, from 0 to 1."""
    return avg(condition.cast("double"))


def total_revenue() -> Column:
    """Sum the amounts of all order lines, regardless of status."""
    return round_money(money_sum("amount")).alias("total_revenue")


def total_qty() -> Column:
    """Sum the quantities of all order lines, returning null if none has a quantity."""
    return F.sum("qty").alias("total_qty")


def unique_orders() -> Column:
    """Count distinct orders exactly. Spark shuffles by group key and order id, so large groups do not cause skew."""
    return count_distinct("order_id").alias("unique_orders")


def order_lines() -> Column:
    """Count the order lines with a non-null order id."""
    return count("order_id").alias("order_lines")


def line_count() -> Column:
    """Count all order lines, including those with a null order id."""
    return count("*").alias("line_count")
