"""Order line history, reconstructed from all records in Bronze."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    struct,
)

from tierflow.functions.instants import hours_between, to_utc_date
from tierflow.functions.measures import round_money, money_sum
from tierflow.functions.orders import is_pending, status_class
from tierflow.operators.calendars import fill_missing_dates
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.periods import build_state_periods
from tierflow.plans.silver.cleaning import clean_column
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY


def status_history(bronze_df: DataFrame) -> DataFrame:
    """Return each order line's statuses as numbered SCD Type 2 periods; the last is open-ended and current."""
    return _build_line_periods(bronze_df, clean_column("status")).select(
        *LINE_KEY,
        col("period_no").cast("int"),
        col("state").alias("status"),
        "valid_from",
        "valid_to",
        isnull("next_state").alias("is_current"),
    )


def status_transitions(bronze_df: DataFrame) -> DataFrame:
    """Count order line transitions between status classes and measure the time spent in the source class."""
    transitions_df = _build_line_periods(bronze_df, status_class()).filter(
        isnotnull("next_state")
    )
    duration_hours = hours_between("valid_from", "valid_to")
    return transitions_df.groupBy(
        col("state").alias("from_class"), col("next_state").alias("to_class")
    ).agg(
        count("*").alias("transitions"),
        count_distinct(struct(*LINE_KEY)).alias("line_count"),
        avg(duration_hours).alias("avg_hours"),
        F.max(duration_hours).alias("max_hours"),
    )


def open_backlog(bronze_df: DataFrame) -> DataFrame:
    """Count the order lines pending at the end of each UTC day, along with those opened and closed that day."""
    was_open = lag("is_open", default=False).over(
        Window.partitionBy(*LINE_KEY).orderBy("day")
    )
    daily_changes_df = (
        _end_of_day_states(bronze_df)
        .withColumn("is_open", is_pending())
        .withColumn("was_open", was_open)
        .groupBy("day")
        .agg(
            count_if(col("is_open") & ~col("was_open")).alias("opened"),
            count_if(col("was_open") & ~col("is_open")).alias("closed"),
        )
    )
    # The unpartitioned window is safe because the input has only one row per day.
    open_lines = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    return fill_missing_dates(daily_changes_df, "day").select(
        "day", open_lines.alias("open_lines"), "opened", "closed"
    )


def revenue_restatements(bronze_df: DataFrame) -> DataFrame:
    """Return every change in the revenue that a nightly report would have shown for each order date.

    Each new version of an order line adds its amount to its order date and reverses the previous version's entry.
    This needs only two entries per version, instead of a snapshot row per line for every subsequent day.
    """
    previous_entry = lag("entry").over(Window.partitionBy(*LINE_KEY).orderBy("day"))
    reversal = struct("previous.date", (-col("previous.amount")).alias("amount"))
    revenue_deltas_df = (
        _end_of_day_states(bronze_df)
        .withColumn("entry", struct(clean_column("date"), clean_column("amount")))
        .withColumn("previous", previous_entry)
        .select(col("day").alias("as_of_day"), inline_outer(array("entry", reversal)))
        .filter(isnotnull("date"))
        .groupBy("date", "as_of_day")
        .agg(money_sum("amount").alias("booked"))
    )
    as_of_window = Window.partitionBy("date").orderBy("as_of_day")
    reported_revenue = col("reported_revenue")
    return (
        revenue_deltas_df.withColumn(
            "reported_revenue", round_money(F.sum("booked").over(as_of_window))
        )
        .withColumn(
            "revenue_change",
            round_money(
                reported_revenue - lag(reported_revenue, default=0.0).over(as_of_window)
            ),
        )
        .filter(col("revenue_change") != 0)
        .drop("booked")
    )


def _build_line_periods(bronze_df: DataFrame, state: Column) -> DataFrame:
    return build_state_periods(
        bronze_df.withColumn("state", state), LINE_KEY, ARRIVAL_ORDER
    )


def _end_of_day_states(bronze_df: DataFrame) -> DataFrame:
    """Return the latest record per order line and ingestion `day`, reducing even hot keys to one row per day."""
    return latest_per_key(
        bronze_df.withColumn("day", to_utc_date("ingest_timestamp")),
        [*LINE_KEY, "day"],
        ARRIVAL_ORDER,
    )
