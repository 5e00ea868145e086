"""Source file lineage, arrival lag and downstream reconciliation for Bronze records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tierflow.functions.instants import to_utc_date
from tierflow.functions.measures import (
    line_count,
    percent,
    rounded_sum,
    sum_or_zero,
    sum_where,
)
from tierflow.functions.parsing import parse_date
from tierflow.operators.dedup import earliest_per_key
from tierflow.plans.silver.cleaning import clean_column
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY


def file_contributions(bronze_df: DataFrame) -> DataFrame:
    """Count each source file's new order lines, lines that survive deduplication, and redelivered rows."""
    arrival_order = struct(*ARRIVAL_ORDER)
    first_and_last_file = array(
        F.min(arrival_order)["source_file"], F.max(arrival_order)["source_file"]
    )
    line_counts_df = (
        bronze_df.groupBy(*LINE_KEY)
        .agg(first_and_last_file.alias("ends"))
        .select(posexplode("ends").alias("end", "source_file"))
        .groupBy("source_file")
        .agg(
            count_if(col("end") == 0).alias("new"),
            count_if(col("end") == 1).alias("surviving"),
        )
    )

    first_ingested_at = F.min("ingest_timestamp").over(Window.partitionBy("index"))
    file_stats_df = (
        bronze_df.groupBy(*ARRIVAL_ORDER)
        .agg(count("*").alias("copies"))
        .withColumn("seen_before", col("ingest_timestamp") > first_ingested_at)
        .groupBy("source_file")
        .agg(
            F.min("ingest_timestamp").alias("first_ingest"),
            F.sum("copies").alias("bronze_rows"),
            sum_where(col("seen_before"), "copies").alias("redelivered_rows"),
        )
    )
    return file_stats_df.join(line_counts_df, "source_file", "left").select(
        "source_file",
        "first_ingest",
        "bronze_rows",
        zeroifnull("new").alias("new_lines"),
        zeroifnull("surviving").alias("surviving_lines"),
        "redelivered_rows",
    )


def reconcile_stages(bronze_df: DataFrame) -> DataFrame:
    """Return a single row reconciling row counts and revenue across Bronze, Silver and Gold.

    Rows with the same record index and source file are exact duplicates, so the wide columns are never read.
    """
    records_df = (
        bronze_df.groupBy(*LINE_KEY, *ARRIVAL_ORDER, "amount")
        .agg(count("*").alias("copies"))
        .withColumn("amount", clean_column("amount"))
    )
    line_stats_df = records_df.groupBy(*LINE_KEY).agg(
        F.sum("copies").alias("rows"),
        count("*").alias("records"),
        F.sum(col("amount") * col("copies")).alias("all_amounts"),
        max_by("amount", struct(*ARRIVAL_ORDER)).alias("kept_amount"),
    )
    bronze_count = sum_or_zero("rows")
    distinct_count = sum_or_zero("records")
    silver_count = count("*")
    return line_stats_df.agg(
        bronze_count.alias("bronze_rows"),
        (bronze_count - distinct_count).alias("exact_repeats"),
        (distinct_count - silver_count).alias("superseded_rows"),
        silver_count.alias("silver_rows"),
        (bronze_count - silver_count).alias("rows_removed"),
        count("order_id").alias("gold_order_lines"),
        rounded_sum("all_amounts").alias("bronze_revenue"),
        rounded_sum("kept_amount").alias("silver_revenue"),
    )


def arrival_lags(bronze_df: DataFrame) -> DataFrame:
    """Count order lines by the lag in days from order date to first ingestion, with cumulative percentages."""
    earliest_df = earliest_per_key(bronze_df, LINE_KEY, ARRIVAL_ORDER)
    lag_days = datediff(to_utc_date("ingest_timestamp"), parse_date(col("date")))
    lag_counts_df = earliest_df.groupBy(lag_days.alias("lag_days")).agg(line_count())

    # The window stays small because the input has only one row per day of lag.
    has_lag_days = isnotnull("lag_days")
    window = Window.partitionBy(has_lag_days)
    cumulative_pct = percent(
        F.sum("line_count").over(window.orderBy("lag_days")),
        F.sum("line_count").over(window),
    )
    return lag_counts_df.withColumn(
        "cumulative_pct", when(has_lag_days, cumulative_pct)
    )
