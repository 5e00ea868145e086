"""Merge multiple feeds into Silver concurrently while Gold jobs read it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from tierflow.functions.measures import money_sum, rounded_sum, sum_or_zero
from tierflow.functions.orders import is_cancelled, is_shipped
from tierflow.operators.dedup import latest_per_key
from tierflow.plans.silver.merging import merge_lines
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.session import run_concurrently
from tierflow.sources.history import get_version_history
from tierflow.sources.tables import publish
from tierflow.sources.versions import VersionedTable

READER = "reader"


def split_feeds_by_event(updates_df: DataFrame) -> dict[str, DataFrame]:
    """Split updates into shipment, cancellation and order feeds, one per upstream system."""
    return {
        "shipments": updates_df.filter(is_shipped()),
        "cancellations": updates_df.filter(is_cancelled()),
        "orders": updates_df.filter(~is_shipped() & ~is_cancelled()),
    }


def merge_concurrently(
    silver: VersionedTable, feeds: Mapping[str, DataFrame], reports_path: str
) -> DataFrame:
    """Merge the feeds concurrently, one job per feed and without locking, and report on consistency.

    After its merge, each job writes a revenue report for the latest version while other jobs may still be
    committing. One additional job is read-only. The result has one row per job: the version it committed, the
    version it read, the report totals, whether the report's row count matches that version, and the job's
    `lost_updates` in the final table.
    """

    def run_job(job: str) -> DataFrame:
        committed_version = (
            merge_lines(silver, feeds[job]).number if job in feeds else None
        )
        read_version = silver.version()
        agg_exprs = [
            count("*").alias("line_count"),
            money_sum("amount").alias("revenue"),
        ]
        report_df = publish(
            silver.scan(read_version).groupBy("category").agg(*agg_exprs),
            f"{reports_path}/{job}",
        )
        return report_df.agg(
            lit(job).alias("job"),
            lit(committed_version).cast("int").alias("committed_version"),
            lit(read_version.number).alias("read_version"),
            sum_or_zero("line_count").alias("row_count"),
            rounded_sum("revenue").alias("total_revenue"),
        )

    jobs_df = reduce(
        DataFrame.unionByName, run_concurrently(silver.spark, run_job, [*feeds, READER])
    )
    counts_df = get_version_history(silver).select(
        col("version").alias("read_version"), col("row_count").alias("size")
    )
    is_complete = (col("row_count") == col("size")).alias("is_whole")
    jobs_df = jobs_df.join(counts_df, "read_version").select(
        *jobs_df.columns, is_complete
    )
    return jobs_df.join(lost_updates(silver.read(), feeds), "job", "left").fillna(
        {"lost_updates": 0}
    )


def lost_updates(lines_df: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per `job`, the lines whose latest row is in its feed but not in the table. Jobs with none are omitted."""
    columns = (*LINE_KEY, *ARRIVAL_ORDER)
    stored_df = lines_df.select(*columns, lit(None).cast("string").alias("job"))
    feed_dfs = [df.select(*columns, lit(job).alias("job")) for job, df in feeds.items()]
    candidates_df = reduce(DataFrame.unionByName, feed_dfs, stored_df).withColumn(
        "is_stored", isnull("job")
    )
    latest_df = latest_per_key(candidates_df, LINE_KEY, [*ARRIVAL_ORDER, "is_stored"])
    return (
        latest_df.filter(~col("is_stored"))
        .groupBy("job")
        .agg(count("*").alias("lost_updates"))
    )
