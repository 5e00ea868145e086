"""Helpers for running this package's Arrow functions in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.sources.folders import Folder
from tierflow.sources.workspace import ScratchFolder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# A task's working memory is tens of times its batch size, so limit batches by bytes as well as by rows.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *args: Column
) -> Column:
    """Apply `func` to the given columns as a scalar Arrow UDF. It must return one value per row."""
    _prepare_session(SparkSession.active())

    def compute(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(compute, return_type)(*args)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It may yield any number of rows, as named columns."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(compute, schema)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship the library to the executors once per SparkContext."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        folder = Folder(spark, ScratchFolder(spark).new_path())
        archive_name = f"tierflow-{uuid.uuid4().hex}.zip"
        folder.write_bytes(archive_name, _library_archive())
        spark.sparkContext.addPyFile(folder.uri(archive_name))
        _initialized_contexts.add(spark.sparkContext)


def _library_archive() -> bytes:
    """Zip the library's modules. The result is empty if they were imported from a zip, which executors already have."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
