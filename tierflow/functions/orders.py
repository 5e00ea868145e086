"""Expressions that interpret an order line's status and promotion columns. None of them returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    split,
    trim,
    when,
)

from tierflow.functions.parsing import is_blank


def normalize_text(col_name: str) -> Column:
    """Return a column as a trimmed, lowercase string. Null becomes an empty string."""
    return lower(trim(coalesce(col(col_name).cast("string"), lit(""))))


def is_cancelled() -> Column:
    """Return whether the order line was cancelled."""
    return normalize_text("status") == "cancelled"


def is_shipped() -> Column:
    """Return whether the order line has shipped, including later statuses such as 'Shipped - Sent Back'."""
    return normalize_text("status").startswith("shipped")


def is_pending() -> Column:
    """Return whether the order line has any pending status, such as 'Pending - Awaiting Payment'."""
    return normalize_text("status").startswith("pending")


def status_class() -> Column:
    """Classify the status as 'Cancelled', 'Shipped', 'Pending' or 'Other'."""
    return (
        when(is_shipped(), "Shipped")
        .when(is_cancelled(), "Cancelled")
        .when(is_pending(), "Pending")
        .otherwise("Other")
    )


def has_promotion() -> Column:
    """Return whether `promotion_ids` is non-blank."""
    return ~is_blank(col("promotion_ids"))


def promotion_codes() -> Column:
    """Split the comma-separated `promotion_ids` into distinct, trimmed, non-empty codes."""
    codes = split(trim(coalesce("promotion_ids", lit(""))), " *, *")
    return array_remove(array_distinct(codes), "")
