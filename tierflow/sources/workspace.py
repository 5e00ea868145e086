"""Shared storage for checkpoints and intermediate tables.

On a cluster, the location is set by `spark.checkpoint.dir`. Data written there survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tierflow.errors import ConfigurationError
from tierflow.session import session_settings
from tierflow.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame materialized in the shared folder, with its size and the metrics (`figures`) observed on write."""

    rows: DataFrame
    row_count: int
    byte_count: int
    figures: Mapping[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tierflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a temporary table that is deleted on application exit.

    Use this instead of a checkpoint for iterative self-joins. A checkpoint retains the size estimate of its source
    plan, and these estimates multiply on each iteration until computing them takes longer than the query itself.
    """
    return ScratchFolder(rows.sparkSession).table(rows)


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly so that concurrent jobs do not each compute the uncached partitions.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class ScratchFolder:
    """A temporary folder for intermediate tables, deleted at the end of a `with` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_temp_path(spark, "scratch"))
        self._folder.create_temporary()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.delete()

    def new_path(self) -> str:
        """Return a unique path in the folder."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to the folder as Parquet and read it back."""
        spark, path = rows.sparkSession, self.new_path()
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


def measure(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> MaterializedTable:
    """Materialize a DataFrame, collecting its row count, estimated size and any extra aggregates in the same pass."""
    aggregates |= {
        "row_count": count("*"),
        "byte_count": F.sum(estimate_row_bytes(rows.schema)),
    }
    observation = Observation()
    materialized_df = materialize_fn(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    metrics = observation.get
    return MaterializedTable(
        materialized_df,
        metrics.pop("row_count"),
        metrics.pop("byte_count") or 0,
        metrics,
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size as a fixed slot per field plus the size of its variable-width values."""

    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            return _BYTES_PER_FIELD * array_size(field.name)
        return octet_length(col(field.name).cast("string"))

    variable_width_fields = [
        field for field in schema if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return sum(
        (zeroifnull(estimate_field_bytes(field)) for field in variable_width_fields),
        lit(_BYTES_PER_FIELD * len(schema)),
    )
