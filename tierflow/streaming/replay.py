"""Replay stored data as a stream for backfills."""

import json
import logging
import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from tierflow.errors import ConfigurationError
from tierflow.functions.instants import to_utc_date
from tierflow.functions.parsing import is_blank
from tierflow.operators.joins import join_group_stats
from tierflow.schema import BRONZE_SCHEMA
from tierflow.sources.folders import Folder
from tierflow.sources.landing import land_files, read_records
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.tables import list_files, read_published_metadata, read_table
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import ScratchFolder, materialize
from tierflow.streaming.ingest import with_lineage
from tierflow.streaming.running import (
    BATCH_BYTES,
    CommitMetadata,
    make_idempotent_writer,
    create_file_stream_reader,
    run_stream,
)

log = logging.getLogger(__name__)

_MAX_ROWS_PER_FILE = 200_000
_CALENDAR_SCHEMA = "landing_day string, batch_no int, file_count bigint"


def stream_appended_rows(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return a stream of the rows appended to Bronze or to any folder of Parquet files."""
    schema = read_table(spark, path).schema
    reader = create_file_stream_reader(spark, batch_bytes)
    if VersionedTable(spark, path).exists():
        raise ConfigurationError(
            f"{path} has versions, whose rows replace each other, and cannot be followed"
        )
    latest_commit = AppendOnlyTable(spark, path).folders.latest()
    table_metadata = latest_commit or read_published_metadata(spark, path)
    file_format = table_metadata.layout.file_format if table_metadata else "parquet"
    return reader.load(
        path, file_format, schema, recursiveFileLookup=bool(latest_commit)
    ).select(*schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's current snapshot in at least `batches` micro-batches of at most `batch_bytes` each.

    A batch reads one or more whole files. If the table's files exceed the batch size or may contain superseded rows,
    the table is first rewritten as smaller files in the shared folder.
    """

    def get_file_and_batch_sizes(folder: str) -> tuple[int, int]:
        """Return the largest file size and the batch size limit, both in bytes."""
        max_file_bytes, total_bytes = (
            list_files(spark, folder).agg(F.max("length"), F.sum("length")).first()
        )
        return max_file_bytes or 0, min(
            batch_bytes, math.ceil((total_bytes or 1) / batches)
        )

    if Folder(spark, path).is_folder() and not VersionedTable(spark, path).exists():
        max_file_bytes, max_batch_bytes = get_file_and_batch_sizes(path)
        if max_file_bytes <= max_batch_bytes:
            return stream_appended_rows(spark, path, max_batch_bytes).select(*columns)
    df = read_table(spark, path).select(*columns)
    staging_path = ScratchFolder(spark).new_path()
    df.write.option(
        "maxRecordsPerFile", min(math.ceil(df.count() / batches), _MAX_ROWS_PER_FILE)
    ).parquet(staging_path)
    return (
        create_file_stream_reader(spark, get_file_and_batch_sizes(staging_path)[1])
        .schema(df.schema)
        .parquet(staging_path)
    )


def replay_by_day(lines_df: DataFrame, bronze_path: str, checkpoint: str) -> DataFrame:
    """Backfill Bronze from archived files, one landing day per batch, oldest first, and return the progress log.

    `lines_df` contains the files' text lines and their `landed_at`. The files are staged once, partitioned by day.
    A single stream then reads a calendar of those days, and each batch loads only that day's partition. Each day's
    log entry is committed atomically with its rows, so an interrupted replay resumes at the first uncommitted day.
    """
    spark = lines_df.sparkSession
    bronze, calendar_dir = AppendOnlyTable(spark, bronze_path), Folder(
        spark, f"{checkpoint}/calendar"
    )
    bronze.create_if_absent(StructType.fromDDL(BRONZE_SCHEMA))
    bronze_row_count = bronze.read().count()

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        nonlocal bronze_row_count
        calendar_row = batch_df.first()
        records_df = read_records(
            lambda: spark.read, f"{landing_path}/landing_day={calendar_row.landing_day}"
        )
        log_entry = calendar_row.asDict() | {"rows_before": bronze_row_count}
        bronze_row_count += bronze.append(
            with_lineage(records_df), {**metadata, "day": log_entry}, "replay"
        ).row_count
        log.info(
            "replayed %s: %d rows in Bronze", calendar_row.landing_day, bronze_row_count
        )

    file_stats_df = materialize(_summarize_nonempty_files(lines_df))
    _write_calendar(file_stats_df, calendar_dir)
    last_committed_day = (
        bronze.folders.latest().notes.get("day", {}).get("landing_day", "0001-01-01")
    )
    pending_df = join_group_stats(
        lines_df,
        file_stats_df.filter(col("landing_day") > last_committed_day),
        ["file_name"],
        "lines",
    )
    with ScratchFolder(spark) as scratch:
        landing_path = land_files(pending_df, scratch.new_path(), ["landing_day"])
        calendar_df = spark.readStream.options(maxFilesPerTrigger=1).json(
            calendar_dir.path, _CALENDAR_SCHEMA
        )
        run_stream(
            calendar_df,
            make_idempotent_writer(bronze, "replay", append_batch),
            f"{checkpoint}/stream",
        )

    commit_schema = f"operation string, row_count bigint, notes struct<day: struct<{_CALENDAR_SCHEMA}, rows_before bigint>>"
    commits_df = bronze.folders.descriptions(commit_schema).filter(
        col("operation") == "replay"
    )
    return commits_df.select("notes.day.*", "row_count").select(
        col("landing_day").cast("date"),
        "batch_no",
        "file_count",
        col("row_count").alias("records"),
        (col("rows_before") + col("row_count")).alias("bronze_rows"),
    )


def _summarize_nonempty_files(lines_df: DataFrame) -> DataFrame:
    """Return the line count and earliest UTC landing date of each file that has records after its header."""
    last_nonblank_line_no = F.max(when(~is_blank(col("line_text")), col("line_no")))
    file_stats_df = lines_df.groupBy("file_name").agg(
        to_utc_date(F.min("landed_at")).alias("landing_day"),
        count("*").alias("lines"),
        (last_nonblank_line_no > F.min("line_no")).alias("has_records"),
    )
    return file_stats_df.filter("has_records").drop("has_records")


def _write_calendar(file_stats_df: DataFrame, calendar_dir: Folder) -> None:
    """Write one small JSON file per landing day.

    The file source processes files by modification time, so those times are set in landing day order.
    """
    calendar_dir.create()
    for batch_no, (day, file_count) in enumerate(
        sorted(file_stats_df.groupBy("landing_day").count().collect()), start=1
    ):
        entry = {
            "landing_day": day.isoformat(),
            "batch_no": batch_no,
            "file_count": file_count,
        }
        calendar_dir.write_text(f"{day}.json", json.dumps(entry))
        calendar_dir.set_modified(
            f"{day}.json", datetime.fromtimestamp(0, UTC) + timedelta(seconds=batch_no)
        )
