"""Helpers for comparing Spark results with DuckDB and with plain Python values."""

import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

TABLES = (
    "landing_lines",
    "bronze_lines",
    "silver_lines",
    "silver_updates",
    "order_report",
)


def sample_folder(name: str) -> Path:
    """Return the path to a folder of generated tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / name


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def create_df(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    """Create a DataFrame from tuples, inferring column types from the values."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return df.select(column).toArrow().sort_by(column)[column].to_pylist()


def fail_once(function: Callable, at_call: int = 1, after: bool = False) -> Callable:
    """Wrap a function so that call number `at_call` raises. If `after` is set, run the function before raising."""
    call_count = 0

    def wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != at_call:
            return function(*args, **kwargs)
        if after:
            function(*args, **kwargs)
        raise OSError("planned failure")

    return wrapper


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a Counter of tuples."""
    return Counter(table_to_tuples(df.select(*columns or df.columns).toArrow()))


def table_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples in row order, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in _normalize_types(table).columns))
    )


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual_table = _normalize_types(actual.toArrow())
    expected_table = _normalize_types(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def parquet_row_counts(folder: str | Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a folder, including those in hidden directories."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("part-*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of a DataFrame's largest output partition."""
    return max(row_multiset(df.select(spark_partition_id().alias("task"))).values())


def sorts_before_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan sorts before the shuffle. Assumes a single shuffle."""
    return "Sort" in get_physical_plan(df).rpartition("Exchange")[2]


def shuffled_join_keys(df: DataFrame) -> str:
    """Return the join keys of all sort-merge and shuffled hash joins in the physical plan."""
    return " ".join(
        re.findall(
            r"(?:SortMerge|ShuffledHash)Join (\[.*?\]), \[", get_physical_plan(df)
        )
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect `rows_read` and `bytes_shuffled` for the jobs in a `with` block. Metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store early, so the lookup can fail.
        with suppress(Py4JJavaError):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
            )


def _normalize_types(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table_to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-7)
    return got == wanted
