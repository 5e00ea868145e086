"""Streaming deduplication by key, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, isnull, struct

from tierflow.schema import LINE_KEY
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.streaming.running import (
    CommitMetadata,
    make_idempotent_writer,
    run_stateful_stream,
)


def deduplicate_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in its first micro-batch, without storing payload columns. Requires update output mode.

    `dropDuplicates` would shuffle every row of a hot key to one task; partial aggregation combines them first. The
    aggregation emits a key in every batch that contains it, and the key is new if its first and last batch match.
    Batches are identified by the current timestamp, which Spark fixes per batch and records in the checkpoint.
    """
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    seen_keys_df = (
        stream.select(*keys, current_timestamp().alias("_batch"))
        .groupBy(*keys)
        .agg(is_new)
    )
    return seen_keys_df.filter("_is_new").select(*keys)


def append_new_lines(
    stream: DataFrame,
    table: AppendOnlyTable,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Append one row per order line to a table, in the micro-batch where the line first appears.

    The input rows are unioned with the output of `deduplicate_keys`, so the row to keep is selected within the
    batch and never enters the state store.
    """
    rows_df = stream.select(*LINE_KEY, struct("*").alias("_row"))
    rows_and_keys_df = rows_df.unionByName(
        deduplicate_keys(stream, LINE_KEY), allowMissingColumns=True
    )

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        lines_df = batch_df.groupBy(*LINE_KEY).agg(
            F.min("_row").alias("_row"), bool_or(isnull("_row")).alias("_is_new")
        )
        table.append(lines_df.filter("_is_new").select("_row.*"), metadata)

    table.create_if_absent(stream.schema)
    run_stateful_stream(
        rows_and_keys_df,
        make_idempotent_writer(table, "new lines", append_batch),
        checkpoint,
        every,
        state_partitions,
    )
