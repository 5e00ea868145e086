"""File layouts and manifests for writing, verifying and reading the output folder of a single Spark write."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.errors import SchemaMismatchError, VerificationError
from tierflow.sources.folders import Folder

# Readers for Parquet, ORC and similar formats skip files whose names start with an underscore.
MANIFEST_FILE = "_contents.json"

# Escaping can triple a label's length, and file systems limit names to 255 bytes.
_MAX_LABEL_BYTES = 64


def to_partition_label(value: Column) -> Column:
    """Convert a value to a label that is safe in folder names, shortening long values to a prefix and a hash."""
    sanitized = regexp_replace(value.cast("string"), r"\p{Cntrl}", "_")
    shortened = concat(
        substring(sanitized, 1, 12), lit("~"), substring(sha2(sanitized, 256), 1, 15)
    )
    return when(octet_length(sanitized) <= _MAX_LABEL_BYTES, sanitized).otherwise(
        shortened
    )


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for any `file_format` supported by Spark.

    Each `partition_by` column produces `<column>_label=<label>` folders (see `to_partition_label`) and is also stored
    in the data files, so every value round-trips unchanged. If `labelled` is False, the data is partitioned directly
    by the source columns. Rows with equal `cluster_by` values are co-located within a partition, so filters on those
    columns read fewer files.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    labelled: bool = True

    @property
    def labels(self) -> dict[str, str]:
        """The mapping from partition label columns to their source columns."""
        return {f"{name}_label": name for name in self.partition_by if self.labelled}

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Add the partition label columns."""
        return df.withColumns(
            {
                label: to_partition_label(col(name))
                for label, name in self.labels.items()
            }
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition and clustering columns to co-locate rows that belong in the same file.

        Unlike a repartition, a rebalance splits skewed partitions across tasks and coalesces small ones.
        """
        columns = [*self.partition_by, *self.cluster_by]
        return df.hint("rebalance", *columns) if columns else df

    def write(self, df: DataFrame, path: str, mode: str = "error") -> None:
        """Write a DataFrame that is already distributed for this layout, sorting within partitions."""
        partition_columns = list(self.labels or self.partition_by)
        if sort_columns := [*partition_columns, *self.cluster_by]:
            df = self.with_labels(df).sortWithinPartitions(*sort_columns)
        df.write.options(**self.options).save(
            path, self.file_format, mode, partition_columns
        )


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True, kw_only=True)
class Manifest:
    """Metadata for a data folder, stored in its MANIFEST_FILE. `notes` holds custom metadata set by the writer."""

    schema: StructType
    layout: Layout = DEFAULT_LAYOUT
    row_count: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load the manifest from a folder."""
        payload = json.loads(folder.read_text(MANIFEST_FILE))
        payload |= {
            "schema": StructType.fromJson(payload["schema"]),
            "layout": Layout(**payload["layout"]),
        }
        return cls(**{attr.name: payload[attr.name] for attr in fields(cls)})

    def save(self, folder: Folder) -> None:
        """Save the manifest to a folder that has not been published yet."""
        payload = vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }
        folder.write_text(MANIFEST_FILE, json.dumps(payload))

    def require_schema(self, df: DataFrame) -> None:
        """Raise SchemaMismatchError if column names or types differ from the manifest. Column order is ignored."""
        expected = {
            (column.name, column.dataType.simpleString()) for column in self.schema
        }
        actual = set(df.dtypes)
        if expected != actual:
            raise SchemaMismatchError(
                f"missing columns {sorted(expected - actual)}, unexpected columns {sorted(actual - expected)}"
            )

    def scan(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        *extra_fields: StructField,
        **options: str,
    ) -> DataFrame:
        """Read folders with this schema and layout, including partition labels and `extra_fields`."""
        label_fields = [
            StructField(label, StringType()) for label in self.layout.labels
        ]
        reader = spark.read.options(**self.layout.options, **options)
        return reader.load(
            list(paths),
            self.layout.file_format,
            StructType([*self.schema, *extra_fields, *label_fields]),
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a folder, returning only the columns in the manifest's schema."""
        return self.scan(spark, [path]).select(*self.schema.names)

    def write(
        self,
        df: DataFrame,
        path: str,
        distribute: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Write to a new folder, verify the row count by reading it back, and return a manifest with that count."""
        observation = Observation()
        # Count after the last shuffle so that task retries following executor loss do not double-count rows.
        self.layout.write(
            (distribute or self.layout.arrange)(df).observe(
                observation, count("*").alias("rows")
            ),
            path,
        )
        written_count = observation.get["rows"]
        read_count = self.scan(df.sparkSession, [path]).count()
        if written_count != read_count:
            raise VerificationError(
                f"{path}: wrote {written_count} rows but read back {read_count}"
            )
        return replace(self, row_count=written_count)
