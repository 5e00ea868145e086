"""Tests for table storage and read consistency across successful, failed and conflicting writes."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from tests.support import (
    row_multiset,
    parquet_row_counts,
    fail_once,
    create_df,
    max_partition_rows,
    get_physical_plan,
    sorts_before_shuffle,
    values,
    work_done,
)
from tierflow.errors import (
    CommitConflictError,
    ConfigurationError,
    SchemaMismatchError,
    UnknownVersionError,
    VerificationError,
)
from tierflow.operators import joins
from tierflow.plans.silver.compaction import compact_table
from tierflow.session import run_concurrently
from tierflow.sources.folders import Folder
from tierflow.sources.history import list_expired_files, get_version_history
from tierflow.sources.layouts import Layout
from tierflow.sources.numbered import (
    SINGLE_WRITER_SETTING,
    AppendOnlyTable,
    Commit,
    CommitLog,
)
from tierflow.sources.tables import publish, read_table
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import (
    ScratchFolder,
    materialize,
    measure,
    get_shared_folder,
)


def create_timestamped_df(spark, *rows: tuple):
    return create_df(spark, list(rows), "id", "time", "part")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_time_travel_by_version_and_timestamp(spark, table):
    first_version = table.overwrite(spark.range(2))
    second_version = table.overwrite(spark.range(5, 8))
    pinned_df = table.read()
    table.restore(0)

    assert values(pinned_df, "id") == values(table.read(1), "id") == [5, 6, 7]
    assert values(read_table(spark, table.path), "id") == [0, 1]
    assert table.version_at(second_version.committed_at).number == 1
    assert (
        table.version_at(second_version.committed_at - timedelta(microseconds=1)).number
        == 0
    )
    history = get_version_history(table).toArrow().to_pydict()
    assert history["operation"] == ["overwrite", "overwrite", "restore 0"]
    assert history["row_count"] == [2, 3, 2]
    assert history["committed_at"][:2] == [
        first_version.committed_at,
        second_version.committed_at,
    ]


def test_unknown_version_raises(spark, table):
    with pytest.raises(UnknownVersionError):
        table.read()
    first_version = table.overwrite(spark.range(1))
    for version_number in (1, -1):
        with pytest.raises(UnknownVersionError):
            table.read(version_number)
    with pytest.raises(UnknownVersionError):
        table.version_at(first_version.committed_at - timedelta(seconds=1))


def test_failed_write_is_not_visible_and_needs_no_cleanup(spark, table):
    table.overwrite(spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("planned"))
    )
    with pytest.raises(PySparkException, match="planned"):
        table.overwrite(failing_df.toDF("id"))

    assert values(read_table(spark, table.path), "id") == [0, 1]
    assert table.overwrite(spark.range(3)).number == 1


def test_write_with_missing_file_is_not_committed(spark, table, monkeypatch):
    original_write = Layout.write

    def write_then_delete_file(layout, df, path):
        original_write(layout, df, path)
        next(Path(path).glob("part-*")).unlink()

    monkeypatch.setattr(Layout, "write", write_then_delete_file)
    with pytest.raises(VerificationError, match="wrote 10 rows but read back 5"):
        table.overwrite(spark.range(0, 10, numPartitions=2))
    with pytest.raises(UnknownVersionError):
        read_table(spark, table.path)


def test_replace_keys_rejects_stale_base_version(spark, table):
    base_version = table.overwrite(
        create_timestamped_df(spark, (0, 0, "a")), key=["id"], order=["time"]
    )
    table.merge(create_timestamped_df(spark, (1, 0, "a")))
    with pytest.raises(CommitConflictError):
        table.replace_keys(
            base_version,
            spark.range(1),
            create_timestamped_df(spark, (2, 0, "a")),
            "replace",
        )
    assert values(table.read(), "id") == [0, 1]


@pytest.mark.parametrize(
    "repeated", [[], [(3, 4, "copy")]], ids=["unique keys", "a repeated key"]
)
def test_interleaved_merges_and_replacements_apply_in_commit_order(
    spark, table, repeated
):
    unchanged_rows = [(key, 5, "kept") for key in range(3, 20)]
    table.overwrite(
        create_timestamped_df(
            spark, (1, 5, "a"), (2, 5, "a"), *unchanged_rows, *repeated
        ),
        Layout(["part"]),
        ["id"],
        ["time"],
    )
    merged_version = table.merge(
        create_timestamped_df(spark, (1, 9, "newer"), (2, 5, "tied"), (0, 1, "new"))
    )
    table.replace_keys(
        merged_version,
        spark.range(1, 3),
        create_timestamped_df(spark, (1, 2, "older")),
        "replace",
    )
    table.merge(create_timestamped_df(spark, (1, 3, "newer again"), (2, 0, "back")))

    assert sorted(row_multiset(table.read(1))) == [
        (0, 1, "new"),
        (1, 9, "newer"),
        (2, 5, "a"),
        *unchanged_rows,
    ]
    assert sorted(row_multiset(table.read(2))) == [
        (0, 1, "new"),
        (1, 2, "older"),
        *unchanged_rows,
    ]
    assert sorted(row_multiset(table.read(3))) == [
        (0, 1, "new"),
        (1, 3, "newer again"),
        (2, 0, "back"),
        *unchanged_rows,
    ]
    assert (
        values(table.read_partition("back"), "id") == [2]
        and table.read_partition("a").isEmpty()
    )
    assert [row.row_count for row in get_version_history(table).collect()] == [
        19 + len(repeated),
        20,
        19,
        20,
    ]


def test_concurrent_writers_get_unique_consecutive_commit_numbers(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path), Commit)

    def publish_commits(writer_id: int) -> list[int]:
        return [
            commit_log.publish(
                Commit(operation=str(writer_id), schema=spark.range(0).schema)
            ).number
            for _ in range(4)
        ]

    numbers_by_writer = run_concurrently(spark, publish_commits, range(8))
    assert (
        sorted(number for numbers in numbers_by_writer for number in numbers)
        == list(range(len(commit_log)))
        == list(range(32))
    )
    assert all(
        commit_log[number].operation == str(writer_id)
        for writer_id, numbers in enumerate(numbers_by_writer)
        for number in numbers
    )


def test_storage_without_atomic_rename_requires_single_writer_mode(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(Folder, "uri", lambda *_: "s3a://made-up-bucket/table")
    with pytest.raises(ConfigurationError, match="atomically"):
        table.overwrite(spark.range(1))

    configure({SINGLE_WRITER_SETTING: "true"})
    table.overwrite(spark.range(2))
    monkeypatch.setattr(Commit, "save", fail_once(Commit.save))
    with pytest.raises(OSError, match="planned"):
        table.overwrite(spark.range(3))
    assert values(table.read(), "id") == [0, 1]
    assert table.overwrite(spark.range(7, 9)).number == 1
    assert values(table.read(), "id") == [7, 8]


def test_partition_values_round_trip(spark, table):
    partition_values = [
        None,
        " ",
        "007",
        "Scarf/Wrap",
        "Kids' & Co",
        "a=b%2F+{*}?[x],y",
        "back\\up",
        "_hidden",
        "Größe",
        "NULL",
    ]
    partition_values += ["", "..", "a\x00\nb", "/" * 64, "/" * 5000, "/" * 5001]
    table.overwrite(
        create_df(spark, list(enumerate(partition_values)), "id", "part"),
        Layout(partition_by=["part"]),
    )
    assert sorted(row_multiset(table.read())) == list(enumerate(partition_values))
    for partition_value in ("", "007", "/" * 5000):
        assert values(table.read_partition(partition_value), "part") == [
            partition_value
        ]


def test_skewed_partition_is_split_across_tasks_and_sorted_by_cluster_key(
    spark, table, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumns(
        {"part": lit("hot"), "day": col("id") % 2}
    )
    table.overwrite(skewed_df, Layout(["part"], ["day"]))

    assert max(parquet_row_counts(table.path).values()) <= 15_000
    for file in parquet_row_counts(table.path):
        days = pq.ParquetFile(file).read()["day"].to_pylist()
        assert days == sorted(days)


def test_compaction_preserves_rows_and_lets_small_files_expire(spark, table):
    table.overwrite(
        create_timestamped_df(spark, (1, 0, "a"), (2, 0, "b")),
        Layout(["part"]),
        ["id"],
        ["time"],
    )
    merged_version = table.merge(create_timestamped_df(spark, (3, 0, "a")))
    old_files = parquet_row_counts(table.path)

    compact_table(table)

    assert (len(old_files), len(parquet_row_counts(table.path).keys() - old_files)) == (
        3,
        2,
    )
    assert row_multiset(table.read()) == row_multiset(table.read(merged_version.number))
    assert values(list_expired_files(table, keep_versions=1), "path") == sorted(
        f"file:{file}" for file in old_files
    )
    assert list_expired_files(table, keep_versions=2).isEmpty()


def create_digest_df(spark, num_rows: int, time: int = 0):
    columns = {
        "time": lit(time),
        "part": (col("id") % 3).cast("string"),
        "text": sha2(F.hex("id"), 512),
    }
    return spark.range(0, num_rows, numPartitions=12).withColumns(columns)


def test_snapshot_restore_preserves_layout_without_shuffle(spark, table):
    table.overwrite(
        create_digest_df(spark, 1000), Layout(["part"], ["text"]), ["id"], ["time"]
    )
    table.merge(create_digest_df(spark, 10, time=1))
    old_files = parquet_row_counts(table.path)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    with work_done(spark) as metrics:
        table.restore(0)

    # Only the row counts used to verify the write are shuffled.
    assert metrics["bytes_shuffled"] < 1000 and row_multiset(
        table.read()
    ) == row_multiset(create_digest_df(spark, 1000))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
    assert len(table.read().inputFiles()) <= len(table.read(0).inputFiles())
    for file in parquet_row_counts(table.path).keys() - old_files:
        texts = pq.ParquetFile(file).read()["text"].to_pylist()
        assert texts == sorted(texts)


def test_compaction_writes_one_file_per_task_near_small_file_threshold(
    spark, table, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    table.overwrite(create_digest_df(spark, 9000), Layout(["part"]), ["id"], ["time"])
    old_files = parquet_row_counts(table.path)
    threshold_bytes = 80_000

    compact_table(table, threshold_bytes)

    new_files = parquet_row_counts(table.path).keys() - old_files
    assert all(
        0.75 * threshold_bytes < file.stat().st_size < 1.5 * threshold_bytes
        for file in new_files
    )
    assert (
        len({file.name.split("-")[1] for file in new_files})
        == len(new_files)
        < len(old_files)
    )
    assert row_multiset(table.read()) == row_multiset(table.read(0))


@pytest.mark.parametrize("partition", [[], ["part"]], ids=["plain", "partitioned"])
def test_compaction_leaves_no_small_files_when_rows_have_shrunk(
    spark, table, partition
):
    table.overwrite(create_digest_df(spark, 9000), Layout(partition), ["id"], ["time"])
    table.merge(create_digest_df(spark, 9000, time=1).withColumn("text", lit("")))
    old_files = parquet_row_counts(table.path)

    compact_table(table, 80_000)

    assert len(table.read().inputFiles()) == (3 if partition else 1)
    assert row_multiset(table.read()) == row_multiset(table.read(1))
    assert values(list_expired_files(table), "path") == sorted(
        f"file:{file}" for file in old_files
    )


@pytest.mark.parametrize("copies", [0, 1], ids=["unique keys", "a repeated key"])
def test_heavily_updated_table_is_sorted_in_bounded_partitions(
    spark, table, task_rows, copies
):
    table.overwrite(
        create_digest_df(spark, 1000).union(create_digest_df(spark, copies)),
        key=["id"],
        order=["time"],
    )
    table.merge(create_digest_df(spark, 1000, time=1))

    assert row_multiset(table.read()) == row_multiset(
        create_digest_df(spark, 1000, time=1)
    )
    assert max_partition_rows(table.read()) <= task_rows and not sorts_before_shuffle(
        table.read()
    )


def test_unchanged_rows_are_not_shuffled_when_changed_keys_cannot_be_broadcast(
    spark, table, no_broadcasts
):
    unchanged_rows = [(key, 5, "kept") for key in range(3, 200)]
    table.overwrite(
        create_timestamped_df(
            spark, (None, 5, "a"), (1, 5, "a"), (2, 5, "a"), *unchanged_rows
        ),
        key=["id"],
        order=["time"],
    )
    merged_version = table.merge(
        create_timestamped_df(spark, (None, 9, "newer"), (1, 5, "tied"), (0, 1, "new"))
    )
    table.replace_keys(
        merged_version, spark.range(2, 3), table.read().limit(0), "delete"
    )

    assert row_multiset(table.read()) == dict.fromkeys(
        [(None, 9, "newer"), (0, 1, "new"), (1, 5, "a"), *unchanged_rows], 1
    )
    assert "LeftAnti, BuildRight" in get_physical_plan(table.read())


def test_key_filter_false_positives_are_returned_exactly_once(
    spark, table, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 4)
    existing_df = create_digest_df(spark, 1000)
    updates_df = create_digest_df(spark, 100, time=1)
    assert (
        100
        < joins.build_key_filter(measure(updates_df.select("id")), ["id"])(
            existing_df, "left_semi"
        ).count()
        < 600
    )

    table.overwrite(existing_df, key=["id"], order=["time"])
    table.merge(updates_df)
    assert row_multiset(table.read()) == row_multiset(updates_df) + row_multiset(
        existing_df.filter("id >= 100")
    )


def test_large_batch_is_merged_and_read_in_bounded_partitions(spark, table, task_rows):
    batch_df = create_digest_df(spark, 1000).union(
        create_digest_df(spark, 1000, time=1)
    )
    table.create_if_absent(batch_df.schema, Layout(), ["id"], ["time"])
    table.merge(batch_df)

    assert row_multiset(table.read()) == row_multiset(
        create_digest_df(spark, 1000, time=1)
    )
    assert max(parquet_row_counts(table.path).values()) <= task_rows
    assert max_partition_rows(table.read()) <= 1.5 * task_rows


def test_rows_with_unique_keys_are_shuffled_once_on_merge_and_not_on_read(
    spark, table, sieve_few_rows
):
    batch_df = create_digest_df(spark, 5000)
    corrections_df = create_digest_df(spark, 50, time=1)
    table.create_if_absent(batch_df.schema, Layout(["part"]), ["id"], ["time"])
    table.merge(corrections_df)

    with work_done(spark) as full_shuffle_metrics:
        row_multiset(batch_df.repartition(8, "id"))
    with work_done(spark) as merge_metrics:
        table.merge(batch_df)
    with work_done(spark) as read_metrics:
        rows = row_multiset(table.read())

    assert rows == row_multiset(corrections_df) + row_multiset(
        batch_df.filter("id >= 50")
    )
    assert (
        merge_metrics["bytes_shuffled"] < 1.5 * full_shuffle_metrics["bytes_shuffled"]
    )
    assert read_metrics["bytes_shuffled"] < 0.5 * full_shuffle_metrics["bytes_shuffled"]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_readers_see_only_last_successful_publish(spark, tmp_path, file_format):
    path = str(tmp_path / "table")
    layout = Layout(["part"], file_format=file_format)
    publish(create_timestamped_df(spark, (1, 0, "a"), (2, 0, "b")), path, layout)
    publish(create_timestamped_df(spark, (3, 0, "007")), path, layout)
    with pytest.raises(PySparkException, match="planned"):
        publish(
            spark.range(1).withColumn("part", raise_error("planned").cast("string")),
            path,
            layout,
        )
    assert row_multiset(
        spark.read.load(path, file_format), "id", "part"
    ) == row_multiset(read_table(spark, path), "id", "part")
    assert row_multiset(read_table(spark, path)) == {(3, 0, "007"): 1}


def test_versioned_table_cannot_be_read_or_overwritten_as_plain_table(spark, table):
    for _ in range(2):
        table.overwrite(spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)
    with pytest.raises(ConfigurationError, match="plain table"):
        publish(spark.range(1), table.path)


def test_append_only_table_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.create_if_absent(spark.range(0).schema)
    table.append(spark.range(1))
    table.append(create_df(spark, [("new",)], "note"))
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(spark, [("text",)], "id"))
    assert row_multiset(table.read()) == row_multiset(
        spark.read.parquet(table.path, mergeSchema=True), "id", "note"
    )
    assert row_multiset(table.read()) == {(0, None): 1, (None, "new"): 1}


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchFolder(spark) as scratch:
        scratch_dir = Path(scratch.new_path()).parent
        assert (
            scratch.table(spark.range(3)).count()
            == sum(parquet_row_counts(scratch_dir).values())
            == 3
        )
    assert not scratch_dir.exists()


def test_plain_parquet_and_empty_tables_are_readable(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    assert values(read_table(spark, str(tmp_path / "plain")), "id") == [0, 1]
    assert values(publish(spark.range(0), str(tmp_path / "empty")), "id") == []


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert values(materialized_df, "id") == [0, 1, 2]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
