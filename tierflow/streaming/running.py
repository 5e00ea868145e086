"""Run streaming queries and commit their micro-batches to a table exactly once."""

import math
import threading
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tierflow.errors import ConfigurationError
from tierflow.session import session_settings
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.versions import VersionedTable

# Spark's default state store keeps all state on the heap, which only suits state that does not grow with the data.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
KEYS_PER_STATE_PARTITION = 5_000_000

# Maximum input per micro-batch (256 GiB): enough to saturate a large cluster, yet cheap to reprocess after a failure.
BATCH_BYTES = 2**38

BatchFunction = Callable[[DataFrame, int], object]
CommitMetadata = Mapping[str, Any]

_settings_lock = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def run_stream(
    stream: DataFrame,
    process_batch: BatchFunction,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Process all input available at startup, or run indefinitely if `every` is set. Raise if the query fails."""
    return _await_query(
        _start_query(stream.writeStream.foreachBatch(process_batch), checkpoint, every)
    )


def run_stateful_stream(
    stream: DataFrame,
    process_batch: BatchFunction,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Run a stateful query like `run_stream`. By default `process_batch` receives the rows updated in each batch.

    State is stored on disk in RocksDB unless the session configures another provider. The state partition count
    defaults to `spark.sql.shuffle.partitions` and is fixed by the first run; adaptive query execution never changes it.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with _settings_lock:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, settings):
            query = _start_query(writer, checkpoint, every)
    return _await_query(query)


def estimate_state_partitions(spark: SparkSession, key_count: int) -> int:
    """Return one state partition per core, or more if `key_count` requires it. Each adds fixed overhead per batch."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(key_count / KEYS_PER_STATE_PARTITION),
    )


def make_idempotent_writer(
    table: AppendOnlyTable | VersionedTable,
    job_name: str,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
) -> BatchFunction:
    """Wrap a non-idempotent write in an idempotent `foreachBatch` function.

    Spark reruns a batch if the query stopped before checkpointing it. `write_batch` therefore receives the batch and
    metadata that identifies it, and must commit both atomically. A table accepts only one checkpoint per `job_name`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        latest_commit = table.folders.latest()
        last_query_id, last_batch_id = (
            latest_commit.notes if latest_commit else {}
        ).get(job_name, (query_id, -1))
        if last_query_id != query_id:
            raise ConfigurationError(
                f"{table.path} was written from another checkpoint, and rows would count twice"
            )
        if batch_id > last_batch_id + 1:
            raise ConfigurationError(
                f"{table.path} lacks batches that the checkpoint has already passed"
            )

        if batch_id <= last_batch_id:
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, {job_name: (query_id, batch_id)})

    return process_batch


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def _await_query(query: StreamingQuery) -> StreamingQuery:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
