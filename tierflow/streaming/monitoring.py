"""Bronze stream monitoring: windowed data quality metrics and alerts for overdue shipments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    struct,
    unix_micros,
    window,
)

from tierflow.functions.orders import normalize_text, is_cancelled
from tierflow.operators.joins import broadcast_if_small, join_on_keys
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.tables import publish
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import measure
from tierflow.streaming.running import run_stateful_stream

SHIPPING_DEADLINE = timedelta(hours=72)

# Rows are pre-aggregated before the shuffle, so window state does not grow with input volume.
_WINDOW_STATE_PARTITIONS = 4

_CLOCK_COLUMN = "clock_micros"


def compute_window_quality(
    bronze: DataFrame, window_duration: str = "3 days", slide_duration: str = "1 day"
) -> DataFrame:
    """Count rows, null keys, null amounts and cancellations per category over sliding ingestion-time windows."""
    metrics = {
        "row_count": count("*"),
        "missing_keys": count_if(isnull("order_id") | isnull("sku")),
        "missing_amounts": count_if(isnull("amount")),
        "cancelled_rows": count_if(is_cancelled()),
    }
    window_bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return (
        bronze.groupBy(
            window("ingest_timestamp", window_duration, slide_duration), "category"
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(*window_bounds, "category", *metrics)
    )


def monitor_ingestion(
    bronze: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> None:
    """Publish the `compute_window_quality` metrics after each micro-batch.

    The state holds only one row per day and category, so no watermark is needed.
    """

    def publish_metrics(metrics_df: DataFrame, _: int) -> None:
        publish(metrics_df, path)

    run_stateful_stream(
        compute_window_quality(bronze),
        publish_metrics,
        checkpoint,
        every,
        _WINDOW_STATE_PARTITIONS,
        "complete",
    )


def alert_unshipped(
    bronze: DataFrame,
    waiting: VersionedTable,
    alerts_path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
    deadline: timedelta = SHIPPING_DEADLINE,
) -> None:
    """Publish alerts for order lines that are still unshipped more than `deadline` after they were first seen.

    The stream keeps each line's latest record in state and emits only the lines updated in a batch. The `waiting`
    table stores all unshipped lines and the high-water mark of ingestion time. Alerts fire as the high-water mark
    advances, even for lines that receive no updates, and shipped lines are never rescanned.
    """
    is_unshipped = (normalize_text("courier_status") == "unshipped") & ~is_cancelled()
    latest_record = F.max(
        struct(*ARRIVAL_ORDER, "fulfilment", is_unshipped.alias("is_waiting"))
    )
    line_status_df = bronze.groupBy(*LINE_KEY).agg(
        latest_record["fulfilment"].alias("fulfilment"),
        F.min("ingest_timestamp").alias("first_seen"),
        latest_record["ingest_timestamp"].alias("last_seen"),
        latest_record["is_waiting"].alias("is_waiting"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = measure(batch_df, latest=F.max(unix_micros("last_seen")))
        unshipped_df = updates.rows.filter("is_waiting").drop("is_waiting")
        max_ingest_micros = updates.figures["latest"] or 0
        if waiting.exists():
            base_version = waiting.version()
            unchanged_df = join_on_keys(
                waiting.scan(base_version),
                broadcast_if_small(updates),
                LINE_KEY,
                "left_anti",
            )
            unshipped_df = unchanged_df.unionByName(unshipped_df)
            max_ingest_micros = max(
                max_ingest_micros, base_version.notes[_CLOCK_COLUMN]
            )
        snapshot_df = waiting.scan(
            waiting.overwrite(unshipped_df, notes={_CLOCK_COLUMN: max_ingest_micros})
        )
        publish(
            snapshot_df.filter(
                unix_micros("first_seen")
                < max_ingest_micros - deadline // timedelta(microseconds=1)
            ),
            alerts_path,
        )

    run_stateful_stream(
        line_status_df, process_batch, checkpoint, every, state_partitions
    )
