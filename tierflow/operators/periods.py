"""Validity periods built from a log of state events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from tierflow.operators.joins import HOT_SHARE, broadcast_if_small, join_on_keys
from tierflow.operators.running import RANGE_ID_COLUMN, partition_by_range
from tierflow.sources.workspace import materialize, measure

# Keys with at most this many events are always sorted in a single task. This threshold does not affect results.
SMALL_KEY_MAX_EVENTS = 2_000


def build_state_periods(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    small_key_max_events: int = SMALL_KEY_MAX_EVENTS,
) -> DataFrame:
    """Collapse each run of consecutive events with the same non-null `state` into one row.

    `order` lists the time column and any tie-breakers; events that tie on all of them must be duplicates. The result
    has the keys, a 1-based `period_no`, `state`, `valid_from`, and the next period's start and state as `valid_to`
    and `next_state`, both null for the last period.

    Non-hot keys use a plain window. A hot key may have more events, or even more periods, than one task can sort, so
    its events are range-partitioned, the same window is applied per range, and periods are merged across boundaries.
    """
    hot_threshold = max(small_key_max_events, events.count() * HOT_SHARE)
    events = events.select(*keys, *order, "state")
    hot_keys = measure(
        events.groupBy(*keys).count().filter(col("count") > hot_threshold)
    )
    if not hot_keys.row_count:
        return _compute_periods(events, keys, order)

    non_hot_events = join_on_keys(
        events, broadcast_if_small(hot_keys), keys, "left_anti"
    )
    hot_events = join_on_keys(
        events, broadcast_if_small(hot_keys), keys, "left_semi"
    ).distinct()
    range_periods = _compute_periods(
        partition_by_range(hot_events, [*keys, *order]), [*keys, RANGE_ID_COLUMN], order
    )
    return _compute_periods(non_hot_events, keys, order).unionByName(
        _merge_periods_across_ranges(materialize(range_periods), keys)
    )


def _compute_periods(
    events: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    event_time = col(order[0])
    is_start = ~lag("state").over(window).eqNullSafe(col("state"))
    starts = events.withColumn("_is_start", is_start).filter("_is_start")
    return starts.select(
        *keys,
        row_number().over(window).cast("bigint").alias("period_no"),
        "state",
        event_time.alias("valid_from"),
        lead(event_time).over(window).alias("valid_to"),
        lead("state").over(window).alias("next_state"),
    )


def _merge_periods_across_ranges(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-range periods into per-key periods."""
    joined = join_on_keys(
        periods,
        broadcast_if_small(measure(_summarize_range_boundaries(periods, keys))),
        [*keys, RANGE_ID_COLUMN],
    )
    return joined.filter(col("period_no") > col("continued")).select(
        *keys,
        (col("period_no") + col("shift")).alias("period_no"),
        "state",
        "valid_from",
        coalesce("valid_to", "following.valid_from").alias("valid_to"),
        coalesce("next_state", "following.state").alias("next_state"),
    )


def _summarize_range_boundaries(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute boundary metadata for each key and range. The per-key window processes only one row per range.

    `continued` is 1 if the range's first period continues from the previous range, `shift` is the offset from
    per-range to per-key period numbers, and `following` is the first period that starts in a later range.
    """
    start = struct("valid_from", "state")
    period_no = col("period_no")
    ranges = periods.groupBy(*keys, RANGE_ID_COLUMN).agg(
        count("*").alias("periods"),
        F.max(when(period_no == 1, start)).alias("first"),
        F.max(when(period_no == 2, start)).alias("second"),
        F.max(when(isnull("next_state"), col("state"))).alias("last_state"),
    )
    running_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COLUMN)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(RANGE_ID_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continued = (
        lag("last_state")
        .over(running_window)
        .eqNullSafe(col("first.state"))
        .cast("int")
    )
    first_new_period = when(col("continued") == 1, col("second")).otherwise(
        col("first")
    )
    return ranges.withColumn("continued", continued).select(
        *keys,
        RANGE_ID_COLUMN,
        "continued",
        (
            F.sum(col("periods") - col("continued")).over(running_window)
            - col("periods")
        ).alias("shift"),
        last(first_new_period, ignorenulls=True)
        .over(following_window)
        .alias("following"),
    )
