"""Utilities for publishing plain tables that any tool can read, and for reading all supported table types."""

import posixpath
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierflow.errors import ConfigurationError
from tierflow.sources.folders import Folder
from tierflow.sources.layouts import MANIFEST_FILE, DEFAULT_LAYOUT, Manifest, Layout
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.versions import VERSIONS_FOLDER, VersionedTable

# Hidden sibling folder of a published table that holds staged writes and backups of replaced tables.
STAGING_FOLDER = "_unpublished"


def publish(
    rows: DataFrame,
    path: str,
    layout: Layout = DEFAULT_LAYOUT,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or overwrite a plain table at `path` and return a DataFrame that reads from it.

    The rows are written and verified in STAGING_FOLDER, then swapped with any existing table, which is kept there as
    a backup. A failed write therefore leaves the existing table unchanged.
    """
    spark = rows.sparkSession
    parent_path, name = posixpath.split(Folder(spark, path).uri())
    parent = Folder(spark, parent_path)
    is_table = parent.exists(f"{name}/{MANIFEST_FILE}") or parent.exists(
        f"{name}/_SUCCESS"
    )
    if parent.exists(name) and not (is_table or parent.is_empty(name)):
        raise ConfigurationError(f"{path} holds something other than a plain table")

    staging_dir = f"{STAGING_FOLDER}/{name}-{uuid.uuid4().hex}"
    manifest = Manifest(schema=rows.schema, layout=layout, notes=notes or {}).write(
        rows, (parent / staging_dir).path
    )
    if layout.labels and not manifest.row_count:
        # An empty partitioned write produces no data files, so add one from which other tools can infer the schema.
        rows.limit(0).write.options(**layout.options).save(
            (parent / staging_dir).path, layout.file_format, "append"
        )
    manifest.save(parent / staging_dir)
    if parent.exists(name):
        parent.move(name, f"{staging_dir}-replaced")
    parent.move(staging_dir, name)
    return manifest.read(spark, path)


def read_published_metadata(spark: SparkSession, path: str) -> Manifest | None:
    """Return the manifest written by `publish` at `path`, or None if there is none."""
    folder = Folder(spark, path)
    return (
        Manifest.load(folder)
        if folder.is_folder() and folder.exists(MANIFEST_FILE)
        else None
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a published, versioned, append-only, plain Parquet or Delta table.

    Delta tables require the Delta Lake package on the cluster.
    """
    folder = Folder(spark, path)
    if not folder.is_folder():
        return spark.read.parquet(path)
    if folder.exists(MANIFEST_FILE):
        return Manifest.load(folder).read(spark, path)
    if folder.exists(VERSIONS_FOLDER):
        return VersionedTable(spark, path).read()
    if (append_only_table := AppendOnlyTable(spark, path)).exists():
        return append_only_table.read()
    return spark.read.load(path, "delta" if folder.exists("_delta_log") else "parquet")


def has_uncompacted_changes(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a versioned table with changes since its last snapshot that must be merged on read."""
    table = VersionedTable(spark, path)
    return (
        Folder(spark, path).is_folder() and table.exists() and table.version().depth > 0
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `path` and `length` of data files without opening them."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
