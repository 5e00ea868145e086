"""Version history and file retention for versioned tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    regexp_extract,
    timestamp_micros,
    when,
    zeroifnull,
)

from tierflow.sources.numbered import FOLDER_NUMBER_COLUMN
from tierflow.sources.tables import list_files
from tierflow.sources.versions import (
    TOMBSTONE_COLUMN,
    VERSIONS_FOLDER,
    Version,
    VersionedTable,
)


def get_version_history(table: VersionedTable) -> DataFrame:
    """Return one row per version, oldest first, with its commit time, operation, rows written and total `row_count`.

    Merges do not read existing rows, so row counts for delta versions are computed here in one pass over the keys.
    """
    version, net_added_dfs = table.version(), []
    while version:
        if version.depth:
            net_added_dfs.append(_count_net_added_keys(table, version))
        version = table.version(version.snapshot - 1) if version.snapshot else None

    schema_ddl = "number int, committed_micros bigint, operation string, row_count bigint, depth int"
    commits_df = table.folders.descriptions(schema_ddl)
    row_count = col("row_count")
    if net_added_dfs:
        commits_df = commits_df.join(
            reduce(DataFrame.union, net_added_dfs), "number", "left"
        )
        window = Window.partitionBy(col("number") - col("depth")).orderBy("number")
        row_count = when(col("depth") == 0, row_count).otherwise(
            zeroifnull(F.sum("gained").over(window))
        )
    return commits_df.select(
        col("number").alias("version"),
        timestamp_micros("committed_micros").alias("committed_at"),
        "operation",
        col("row_count").alias("rows_written"),
        row_count.alias("row_count"),
    ).orderBy("version")


def list_expired_files(table: VersionedTable, keep_versions: int = 1) -> DataFrame:
    """List the `path`, `length` and `version` of data files not used by the latest `keep_versions` versions.

    The library never deletes these files. Deleting them makes older versions impossible to read or restore.
    """
    if keep_versions < 1:
        raise ValueError("the current version has to be kept")
    oldest_retained = table.version(max(0, table.version().number - keep_versions + 1))
    number = regexp_extract("path", f".*/{FOLDER_NUMBER_COLUMN}=([0-9]+)/", 1).cast(
        "int"
    )
    files_df = list_files(
        table.spark, f"{table.path}/{VERSIONS_FOLDER}/{FOLDER_NUMBER_COLUMN}=*"
    ).withColumn("version", number)
    return files_df.filter(col("version") < oldest_retained.snapshot)


def _count_net_added_keys(table: VersionedTable, version: Version) -> DataFrame:
    """Count inserted minus deleted keys for each commit `number` that makes up a version."""
    is_present = F.max(isnull(TOMBSTONE_COLUMN).cast("int")).alias("_present")
    states_df = (
        table.stored_rows(version)
        .groupBy(*version.key, FOLDER_NUMBER_COLUMN)
        .agg(is_present)
    )
    was_present = lag("_present", default=0).over(
        Window.partitionBy(*version.key).orderBy(FOLDER_NUMBER_COLUMN)
    )
    diffs_df = states_df.select(
        col(FOLDER_NUMBER_COLUMN).alias("number"),
        (col("_present") - was_present).alias("step"),
    )
    return diffs_df.groupBy("number").agg(F.sum("step").alias("gained"))
