"""Ingest CSV files from the landing folder into the append-only Bronze table.

Files are tracked by path: an overwritten file is ignored, while a renamed file is ingested again. Each batch is read
back and counted before it is committed to the table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierflow.errors import ConfigurationError
from tierflow.plans.landing.loading import records_by_header
from tierflow.schema import EXPORT_HEADER, LINEAGE_SCHEMA
from tierflow.sources.folders import Folder
from tierflow.sources.landing import FILE_URI, delivery_name, read_records, text_lines
from tierflow.sources.layouts import Layout
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.streaming.running import (
    BATCH_BYTES,
    CommitMetadata,
    make_idempotent_writer,
    create_file_stream_reader,
    run_stream,
)

log = logging.getLogger(__name__)

SOURCE_SYSTEM = "order_export"


@dataclass(frozen=True)
class Ingestion:
    """A streaming job that ingests one landing folder into Bronze.

    `batch_bytes` splits a large backlog into batches that commit independently, so a failure keeps earlier progress.
    `file_format` applies only when creating the Bronze table. Set `every` to a trigger interval, such as "1 minute",
    to keep the stream running.
    """

    spark: SparkSession
    landing: str
    bronze_path: str
    checkpoint: str
    source_system: str = SOURCE_SYSTEM
    batch_bytes: int = BATCH_BYTES
    file_format: str = "parquet"
    every: str | None = None

    def by_position(
        self, header: Sequence[str] = EXPORT_HEADER, check_headers: bool = False
    ) -> int:
        """Ingest each new file once, mapping fields to `header` by position, and return the appended row count.

        With `check_headers`, a header mismatch fails the stream until the file is corrected in place.
        """
        records = with_lineage(
            read_records(self._reader, self.landing, header, check_headers),
            self.source_system,
        )
        return self._append(records, records.schema, lambda batch_df: batch_df)

    def by_header(self) -> int:
        """Ingest each new file once, mapping fields by the file's own header, and return the appended row count.

        New columns are added to the Bronze schema as strings and are null in existing rows.
        """
        lineage_schema = StructType.fromDDL(LINEAGE_SCHEMA)
        return self._append(
            text_lines(self._reader(), self.landing),
            lineage_schema,
            lambda lines_df: with_lineage(
                records_by_header(lines_df, reserved=lineage_schema.names),
                self.source_system,
            ),
        )

    def _reader(self) -> DataStreamReader:
        return create_file_stream_reader(self.spark, self.batch_bytes)

    def _append(
        self,
        stream: DataFrame,
        schema: StructType,
        to_records: Callable[[DataFrame], DataFrame],
    ) -> int:
        bronze, appended_count = AppendOnlyTable(self.spark, self.bronze_path), 0

        def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
            nonlocal appended_count
            appended_count += bronze.append(to_records(batch_df), metadata).row_count

        bronze.create_if_absent(schema, Layout(file_format=self.file_format))
        if "ingest" in bronze.folders.latest().notes and not Folder(
            self.spark, self.checkpoint
        ).exists("offsets"):
            raise ConfigurationError(
                f"{self.bronze_path} was filled from another checkpoint than {self.checkpoint}"
            )
        run_stream(
            stream,
            make_idempotent_writer(bronze, "ingest", append_batch),
            self.checkpoint,
            self.every,
        )
        log.info("%s: appended %d rows", self.bronze_path, appended_count)
        return appended_count


def ingest_files(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    **options: str | int,
) -> int:
    """Ingest files that follow the export's column order. Extra `options` are passed to `Ingestion`."""
    return Ingestion(spark, landing, bronze_path, checkpoint, **options).by_position()


def with_lineage(records: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add the Bronze lineage columns and cast `index`, if present, to bigint. Other fields remain raw strings."""
    cast_columns = (
        {"index": col("index").try_cast("bigint")} if "index" in records.columns else {}
    )
    lineage_columns = {
        "ingest_timestamp": current_timestamp(),
        "source_file": delivery_name(col(FILE_URI)),
        "source_system": lit(source_system),
    }
    return records.withColumns(cast_columns | lineage_columns).drop(FILE_URI)
