"""Optional business rules for typed order lines. All are row-level transformations that need no shuffle."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, month, when, year

from tierflow.functions.orders import has_promotion, is_cancelled, status_class
from tierflow.functions.parsing import is_blank

ADDRESS_COLUMNS = ("ship_city", "ship_state", "ship_postal_code")
UNKNOWN_ADDRESS_VALUE = "UNKNOWN"


def with_derived_columns(lines_df: DataFrame) -> DataFrame:
    """Add the order's year and month, the normalized status, and cancellation and promotion flags."""
    return lines_df.withColumns(
        {
            "order_year": year("date"),
            "order_month": month("date"),
            "normalized_status": status_class(),
            "is_cancelled": is_cancelled(),
            "has_promotion": has_promotion(),
        }
    )


def zero_fill_cancelled(lines_df: DataFrame) -> DataFrame:
    """Fill null amounts with 0 on cancelled lines only, recording each amount's origin in `amount_source`."""
    has_amount = isnotnull("amount")
    return lines_df.withColumns(
        {
            "amount": when(has_amount, col("amount")).when(is_cancelled(), 0.0),
            "amount_source": when(has_amount, "given")
            .when(is_cancelled(), "zero_filled")
            .otherwise("missing"),
        }
    )


def address_is_complete() -> Column:
    """Return a condition that is true when no address field is null or blank."""
    return ~reduce(or_, [is_blank(col(name)) for name in ADDRESS_COLUMNS])


def apply_address_policy(
    lines_df: DataFrame, policy: Literal["label", "drop"] = "label"
) -> DataFrame:
    """Add `address_complete`, then either fill missing address fields with UNKNOWN or drop the affected lines."""
    flagged_df = lines_df.withColumn("address_complete", address_is_complete())
    if policy == "drop":
        return flagged_df.filter("address_complete")
    if policy == "label":
        return flagged_df.withColumns(
            {
                name: when(is_blank(col(name)), UNKNOWN_ADDRESS_VALUE).otherwise(
                    col(name)
                )
                for name in ADDRESS_COLUMNS
            }
        )
    raise ValueError(f"unknown address policy {policy!r}; use 'label' or 'drop'")


def count_incomplete_addresses(lines_df: DataFrame) -> int:
    """Count the lines with an incomplete address, which the 'drop' policy would remove."""
    return lines_df.filter(~address_is_complete()).count()
