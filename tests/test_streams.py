"""Tests for streaming jobs, including failures, restarts and replayed micro-batches."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import (
    create_silver_df,
    make_silver_row,
    timestamp_at_hour,
    make_bronze_row,
)
from tests.support import row_multiset, parquet_row_counts, fail_once, values
from tierflow.plans.silver import compaction
from tierflow.plans.silver.rebuild import write_silver
from tierflow.schema import LINE_KEY
from tierflow.sources.datasets import bronze_lines, dataset_path
from tierflow.sources.numbered import AppendOnlyTable, CommitLog
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.streaming import dedup, monitoring, queries, replay, tiers
from tierflow.streaming.running import ROCKSDB_STATE_SETTINGS, run_stream


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new Parquet file and returns a stream over the source directory."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def add_source_file(schema: pa.Schema, *rows: dict):
        pq.write_table(
            samples.table(list(rows), schema),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return replay.stream_appended_rows(spark, str(source_dir))

    return add_source_file


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Provide a function that fails a job between its first commit and Spark's batch checkpoint, then restarts it."""

    def run_with_restart(job, *args) -> None:
        committer = monitoring if job is monitoring.monitor_ingestion else CommitLog
        monkeypatch.setattr(
            committer, "publish", fail_once(committer.publish, after=True)
        )
        with pytest.raises(StreamingQueryException, match="planned"):
            job(*args)
        job(*args)

    return run_with_restart


@pytest.mark.parametrize("files", [1, 8])
def test_stream_table_emits_all_rows_across_multiple_batches(
    spark, awkward_dir, tmp_path, checkpoint, files
):
    path = dataset_path(awkward_dir, "bronze_lines")
    batches = []
    if files > 1:
        path = str(tmp_path / "folder")
        bronze_lines(spark, awkward_dir).repartition(files).write.parquet(path)

    stream_df = replay.stream_table(spark, path, batches=4)
    run_stream(
        stream_df,
        lambda batch_df, _: batches.append(row_multiset(batch_df)),
        checkpoint,
    )
    assert 4 <= len(batches) <= max(4, files)
    assert sum(batches, Counter()) == row_multiset(bronze_lines(spark, awkward_dir))


def test_stream_table_limits_bytes_per_batch(spark, tmp_path, checkpoint):
    spark.range(0, 1200, numPartitions=12).write.parquet(str(tmp_path / "folder"))
    max_batch_bytes = 2 * max(
        file.stat().st_size for file in parquet_row_counts(tmp_path)
    )
    row_counts = []
    stream_df = replay.stream_table(
        spark, str(tmp_path / "folder"), batch_bytes=max_batch_bytes
    )
    run_stream(
        stream_df, lambda batch_df, _: row_counts.append(batch_df.count()), checkpoint
    )
    assert row_counts == [200] * 6


def test_prefiltered_batches_handle_null_keys_skew_and_late_rows(
    arrive, table, checkpoint, sieve_few_rows
):
    first_batch = [make_bronze_row(n, str(n)) for n in range(10, 300)] + [
        make_bronze_row(n, "hot") for n in range(1000, 3000)
    ]
    first_batch += [
        make_bronze_row(1, None),
        make_bronze_row(1, None),
        make_bronze_row(2, "S1-M", sku=None),
        make_bronze_row(3, None, sku=None),
    ]
    second_batch = [make_bronze_row(n, str(n)) for n in range(300, 600)]
    second_batch += [
        make_bronze_row(4, None, sku=None, category=""),
        make_bronze_row(5, "", date=""),
    ]
    second_batch += [
        make_bronze_row(10, "10", qty="2"),
        make_bronze_row(999, "11", ingest_timestamp=timestamp_at_hour(-1)),
    ]

    for batch in (first_batch, [], second_batch):
        tiers.maintain_silver(
            arrive(samples.BRONZE_ARROW_SCHEMA, *batch), table, checkpoint
        )

    expected = [
        (4, None, 1),
        *((n, "Tunic", 1) for n in (1, 2, 5, *range(10, 600), 2999)),
    ]
    assert row_multiset(table.read(), "index", "category", "qty") == Counter(expected)
    assert table.read_partition("Tunic").count() == len(expected) - 1
    assert table.version(1).row_count == 294


def test_stream_dedup_emits_one_input_row_per_key(spark, data_dir):
    deduped_df = queries.stream_dedup(spark, data_dir)
    bronze_df = bronze_lines(spark, data_dir)
    assert row_multiset(deduped_df, *LINE_KEY) == Counter(
        set(row_multiset(bronze_df, *LINE_KEY))
    )
    assert set(row_multiset(deduped_df)) <= set(
        row_multiset(bronze_df, *deduped_df.columns)
    )


def test_dedup_state_persists_across_restarts(
    spark, arrive, tmp_path, checkpoint, crash_and_resume
):
    table = AppendOnlyTable(spark, str(tmp_path / "table"))
    dedup.append_new_lines(
        arrive(
            samples.BRONZE_ARROW_SCHEMA,
            make_bronze_row(1, "A"),
            make_bronze_row(2, None),
        ),
        table,
        checkpoint,
    )
    late_row = make_bronze_row(5, "B", ingest_timestamp=timestamp_at_hour(-10_000))
    crash_and_resume(
        dedup.append_new_lines,
        arrive(samples.BRONZE_ARROW_SCHEMA, make_bronze_row(3, "A"), late_row),
        table,
        checkpoint,
    )
    dedup.append_new_lines(
        arrive(
            samples.BRONZE_ARROW_SCHEMA,
            make_bronze_row(6, "B"),
            make_bronze_row(7, None),
        ),
        table,
        checkpoint,
    )

    assert values(table.read(), "index") == [1, 2, 5]
    assert any(Path(checkpoint).glob("state/0/0/*.changelog"))
    state_df = spark.read.format("statestore").load(checkpoint)
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_resuming_with_different_checkpoint_is_rejected(arrive, table, checkpoint):
    stream_df = arrive(samples.SILVER_ARROW_SCHEMA, make_silver_row(1))
    tiers.maintain_daily_revenue(stream_df, table, checkpoint)
    with pytest.raises(StreamingQueryException, match="would count twice"):
        tiers.maintain_daily_revenue(stream_df, table, f"{checkpoint}-other")


def test_order_spanning_batches_is_counted_once_per_day(
    arrive, table, checkpoint, crash_and_resume
):
    tiers.maintain_daily_revenue(
        arrive(samples.SILVER_ARROW_SCHEMA, make_silver_row(1, "A", amount=0.004)),
        table,
        checkpoint,
    )
    second_batch = [
        make_silver_row(2, "A", sku="S2", amount=0.004),
        make_silver_row(3, None, date=None, qty=None),
    ]
    crash_and_resume(
        tiers.maintain_daily_revenue,
        arrive(samples.SILVER_ARROW_SCHEMA, *second_batch),
        table,
        checkpoint,
    )

    expected = [(date(2024, 2, 1), 0.01, 2, 1, 2), (None, 100.0, None, 0, 0)]
    assert row_multiset(table.read().drop("unrounded_revenue")) == Counter(expected)


def test_silver_stream_keeps_latest_row_regardless_of_arrival_order(
    arrive, table, checkpoint, crash_and_resume
):
    long_category = "Jacket" * 1000
    tiers.maintain_silver(
        arrive(
            samples.BRONZE_ARROW_SCHEMA,
            make_bronze_row(5, "A"),
            make_bronze_row(6, "B"),
        ),
        table,
        checkpoint,
    )
    second_batch = [
        make_bronze_row(1, "A", qty="9"),
        make_bronze_row(7, "B", qty="2.0", category=long_category),
    ]
    crash_and_resume(
        tiers.maintain_silver,
        arrive(samples.BRONZE_ARROW_SCHEMA, *second_batch),
        table,
        checkpoint,
    )

    assert row_multiset(table.read(), "order_id", "qty", "category") == Counter(
        [("A", 1, "Tunic"), ("B", 2, long_category)]
    )
    assert all(
        file.parent.name.startswith("category_label=")
        for file in parquet_row_counts(table.path)
    )


def test_corrections_propagate_to_gold_after_crash_between_table_writes(
    spark, arrive, checkpoint, crash_and_resume, tmp_path
):
    gold_path = str(tmp_path / "gold")
    silver = write_silver(
        create_silver_df(spark, [make_silver_row(1, status="Pending")]),
        str(tmp_path / "silver"),
    )
    tiers.maintain_status_fulfillment(
        arrive(samples.SILVER_ARROW_SCHEMA, make_silver_row(2, "B")),
        silver,
        gold_path,
        checkpoint,
    )
    assert values(read_table(spark, gold_path), "status") == ["Pending", "Shipped"]

    crash_and_resume(
        tiers.maintain_status_fulfillment,
        arrive(samples.SILVER_ARROW_SCHEMA, make_silver_row(3)),
        silver,
        gold_path,
        checkpoint,
    )
    assert row_multiset(
        read_table(spark, gold_path), "status", "unique_orders", "total_revenue"
    ) == Counter([("Shipped", 2, 200.0)])


def test_stream_compacts_silver_as_changes_accumulate(
    spark, arrive, checkpoint, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_MIN_CHANGE_FOLDERS", 2)
    silver = write_silver(
        create_silver_df(spark, [make_silver_row(0)]), str(tmp_path / "silver")
    )
    gold_path = str(tmp_path / "gold")
    for index in (1, 2, 3):
        updates_df = arrive(
            samples.SILVER_ARROW_SCHEMA, make_silver_row(index, str(index))
        )
        tiers.maintain_status_fulfillment(updates_df, silver, gold_path, checkpoint)
    assert (silver.version().number, silver.version().snapshot) == (4, 3)
    assert values(read_table(spark, gold_path), "unique_orders") == [4]


def test_window_state_uses_few_partitions_despite_high_shuffle_partition_count(
    spark, arrive, table, checkpoint, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    monitoring.monitor_ingestion(
        arrive(samples.BRONZE_ARROW_SCHEMA, make_bronze_row(1)), table.path, checkpoint
    )
    assert 0 < len(list(Path(checkpoint).glob("state/0/[0-9]*"))) < 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_late_row_updates_its_event_time_windows(
    spark, arrive, table, checkpoint, crash_and_resume
):
    stream_df = arrive(
        samples.BRONZE_ARROW_SCHEMA,
        make_bronze_row(1),
        make_bronze_row(2, ingest_timestamp=timestamp_at_hour(2400)),
    )
    monitoring.monitor_ingestion(stream_df, table.path, checkpoint)
    late_stream_df = arrive(
        samples.BRONZE_ARROW_SCHEMA, make_bronze_row(3, amount=None)
    )
    crash_and_resume(
        monitoring.monitor_ingestion, late_stream_df, table.path, checkpoint
    )
    assert row_multiset(
        read_table(spark, table.path), "row_count", "missing_amounts"
    ) == Counter({(2, 1): 3, (1, 0): 3})


def test_unshipped_alerts_fire_when_overdue_and_clear_on_status_update(
    spark, arrive, table, checkpoint, crash_and_resume
):
    targets = (VersionedTable(spark, f"{table.path}-waiting"), table.path, checkpoint)

    def make_status_event(index: int, order_id: str, hour: float, **overrides) -> dict:
        return (
            make_bronze_row(
                index,
                order_id,
                courier_status="Unshipped",
                ingest_timestamp=timestamp_at_hour(hour),
            )
            | overrides
        )

    stream_df = arrive(
        samples.BRONZE_ARROW_SCHEMA,
        make_status_event(1, "A", 0),
        make_status_event(2, "B", 0),
        make_status_event(3, "C", 0),
        make_status_event(4, "D", 72),
    )
    monitoring.alert_unshipped(stream_df, *targets)
    assert read_table(spark, table.path).isEmpty()

    crash_and_resume(
        monitoring.alert_unshipped,
        arrive(samples.BRONZE_ARROW_SCHEMA, make_status_event(5, "E", 73)),
        *targets,
    )
    assert values(read_table(spark, table.path), "order_id") == ["A", "B", "C"]

    late_events = [
        make_status_event(6, "A", 1, courier_status="Shipped"),
        make_status_event(7, "B", 1, status="cancelled"),
        make_status_event(0, "D", -5),
    ]
    monitoring.alert_unshipped(
        arrive(samples.BRONZE_ARROW_SCHEMA, *late_events), *targets
    )
    assert values(read_table(spark, table.path), "order_id") == ["C", "D"]
