"""Tests for CSV ingestion into Bronze and end-to-end pipeline runs, including restarts and failure recovery."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from os import utime
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from tests.samples import (
    HEADER_LINE,
    LANDING_ARROW_SCHEMA,
    make_export_csv,
    timestamp_at_hour,
    make_bronze_row,
    table,
)
from tests.support import assert_same_table, row_multiset, fail_once, run_sql, values
from tierflow.errors import ConfigurationError
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.landing.checks import validate_files
from tierflow.plans.landing.splitting import split_by_day
from tierflow.schema import EXPORT_HEADER
from tierflow.sources.datasets import landing_lines
from tierflow.sources.layouts import Layout
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.tables import read_table
from tierflow.streaming import ingest, queries, replay
from tierflow.streaming import sql as streaming_sql


@pytest.fixture
def lakehouse(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return Lakehouse(spark, str(tmp_path))


@pytest.fixture
def land(tmp_path):
    def write_landing_file(file_name: str, *indexes: int):
        path = tmp_path / "landing" / file_name
        path.write_text(
            make_export_csv(
                [make_bronze_row(index, f"order {index}") for index in indexes]
            )
        )
        return path

    return write_landing_file


def run_ingestion(lakehouse: Lakehouse, **options) -> int:
    return ingest.ingest_files(
        lakehouse.spark,
        lakehouse.landing,
        lakehouse.bronze,
        lakehouse.checkpoint,
        **options,
    )


def run_replay(lakehouse: Lakehouse, lines_df: DataFrame) -> DataFrame:
    return replay.replay_by_day(
        lines_df, lakehouse.bronze, f"{lakehouse.checkpoint}-replay"
    )


def test_ingestion_tracks_files_by_name_regardless_of_age(spark, lakehouse, land):
    land("a b+c.csv", 1, 2)
    assert run_ingestion(lakehouse) == 2

    land("a b+c.csv", 1, 2, 3)
    assert run_ingestion(lakehouse) == 0

    old_mtime = datetime(2020, 1, 1, tzinfo=UTC).timestamp()
    utime(land("resent.csv", 1, 2), (old_mtime, old_mtime))
    land("new.csv", 4)
    assert run_ingestion(lakehouse, batch_bytes=1) == 3
    assert row_multiset(
        read_table(spark, lakehouse.bronze), "source_file", "index"
    ) == Counter(
        [
            ("a b+c.csv", 1),
            ("a b+c.csv", 2),
            ("resent.csv", 1),
            ("resent.csv", 2),
            ("new.csv", 4),
        ]
    )


def test_streaming_ingestion_picks_up_new_files(spark, lakehouse, land):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_ingestion, lakehouse, every="200 milliseconds")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for index in (1, 2):
                hidden_file = land("_upload", index)
                hidden_file.rename(hidden_file.with_name(f"{index}.csv"))
                query.processAllAvailable()
                assert read_table(spark, lakehouse.bronze).count() == index
        finally:
            query.stop()
    assert future.result() == 2


def test_mid_batch_failure_leaves_no_partial_or_duplicate_data(
    spark, lakehouse, land, monkeypatch
):
    land("first.csv", 0)
    run_ingestion(lakehouse)
    land("short.csv", 1)
    land("long.csv", *range(2, 5000))
    with_lineage = ingest.with_lineage
    failing_index = when(col("index") < 4999, col("index")).otherwise(
        raise_error("planned")
    )
    monkeypatch.setattr(
        ingest,
        "with_lineage",
        lambda *args: with_lineage(*args).withColumn("index", failing_index),
    )
    with pytest.raises(StreamingQueryException, match="planned"):
        run_ingestion(lakehouse)
    monkeypatch.undo()
    assert values(read_table(spark, lakehouse.bronze), "index") == [0]

    assert run_ingestion(lakehouse) == 4999
    assert values(read_table(spark, lakehouse.bronze), "index") == list(range(5000))


@pytest.mark.parametrize(
    "fault",
    [Path.unlink, lambda file: copyfile(file, f"{file}.copy")],
    ids=["lost", "doubled"],
)
def test_row_count_mismatch_fails_ingestion_in_any_batch(
    spark, lakehouse, land, monkeypatch, fault
):
    original_write, written_paths = Layout.write, []

    def corrupt_second_write(layout: Layout, df: DataFrame, path: str) -> None:
        original_write(layout, df.coalesce(1), path)
        written_paths.append(path)
        if len(written_paths) == 2:
            fault(next(Path(path).glob("part-*")))

    for index in range(3):
        land(f"{index}.csv", index)
    monkeypatch.setattr(Layout, "write", corrupt_second_write)
    with pytest.raises(StreamingQueryException, match="wrote 1 rows but read back"):
        run_ingestion(lakehouse, batch_bytes=1)
    assert run_ingestion(lakehouse) == 2
    assert values(spark.read.parquet(lakehouse.bronze), "index") == [0, 1, 2]


def test_positional_ingestion_keeps_extra_header_columns(spark, lakehouse, tmp_path):
    header = [*EXPORT_HEADER, "Gift Wrap", "Coupon.Code"]
    (tmp_path / "landing" / "wide.csv").write_text(
        f"{','.join(header)}\n7{',' * 22}yes,C1\n"
    )
    ingest.Ingestion(
        spark, lakehouse.landing, lakehouse.bronze, lakehouse.checkpoint
    ).by_position(header, True)
    assert row_multiset(
        read_table(spark, lakehouse.bronze), "index", "gift_wrap", "coupon_code"
    ) == {(7, "yes", "C1"): 1}


def test_bronze_schema_evolves_from_file_headers(spark, lakehouse, tmp_path):
    ingestion = ingest.Ingestion(
        spark, lakehouse.landing, lakehouse.bronze, lakehouse.checkpoint
    )
    (tmp_path / "landing" / "a.csv").write_text("index,Qty\n1,5,surplus\n")
    assert ingestion.by_header() == 1
    (tmp_path / "landing" / "b.csv").write_text(
        'QTY,Note,note,?,Source File\n6,"x, ""y""",z,q,s\n\t\n'
    )
    assert (ingestion.by_header(), ingestion.by_header()) == (2, 0)

    bronze_df = read_table(spark, lakehouse.bronze).drop(
        "ingest_timestamp", "source_system"
    )
    assert bronze_df.columns == [
        "source_file",
        "index",
        "qty",
        "note",
        "note__3",
        "column__4",
        "source_file__5",
    ]
    assert row_multiset(bronze_df) == Counter(
        [
            ("a.csv", 1, "5", *[None] * 4),
            ("b.csv", None, "6", 'x, "y"', *"zqs"),
            ("b.csv", None, "\t", *[None] * 4),
        ]
    )


def test_file_format_applies_to_all_tiers(spark, lakehouse, land, tmp_path):
    land("first.csv", 1, 2)
    Lakehouse(spark, str(tmp_path), file_format="orc").run()
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".orc"}
    assert values(
        spark.read.orc(f"{lakehouse.gold}/daily_revenue"), "total_revenue"
    ) == [200.0]


def test_existing_bronze_table_rejects_new_checkpoint(spark, lakehouse, land, tmp_path):
    land("first.csv", 1)
    run_ingestion(lakehouse)
    with pytest.raises(ConfigurationError, match="another checkpoint"):
        ingest.ingest_files(
            spark, lakehouse.landing, lakehouse.bronze, str(tmp_path / "other")
        )


@pytest.mark.parametrize("after_commit", [False, True])
def test_failed_replay_resumes_without_loss_or_duplicates(
    spark, awkward_dir, lakehouse, monkeypatch, after_commit
):
    lines_df = landing_lines(spark, awkward_dir)
    monkeypatch.setattr(
        AppendOnlyTable,
        "append",
        fail_once(AppendOnlyTable.append, 3, after=after_commit),
    )
    with pytest.raises(StreamingQueryException, match="planned"):
        run_replay(lakehouse, lines_df)

    expected = run_sql(awkward_dir, streaming_sql.REPLAY_LOG)
    assert_same_table(run_replay(lakehouse, lines_df), expected)
    batch_row_counts = Counter(
        values(read_table(spark, lakehouse.bronze), "ingest_timestamp")
    )
    assert (
        list(batch_row_counts.values())
        == expected.sort_by("batch_no")["records"].to_pylist()
    )
    assert run_ingestion(lakehouse) == 0


def test_resumed_replay_logs_no_batch_for_preceding_empty_day(
    spark, lakehouse, monkeypatch
):
    file_lines = [
        ("empty.csv", 0, HEADER_LINE),
        ("filled.csv", 24, HEADER_LINE),
        ("filled.csv", 24, "1,A"),
    ]
    landing_rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "landed_at": timestamp_at_hour(hour),
            "line_text": text,
        }
        for line_no, (name, hour, text) in enumerate(file_lines)
    ]
    lines_df = spark.createDataFrame(table(landing_rows, LANDING_ARROW_SCHEMA))
    monkeypatch.setattr(AppendOnlyTable, "append", fail_once(AppendOnlyTable.append))
    with pytest.raises(StreamingQueryException, match="planned"):
        run_replay(lakehouse, lines_df)
    assert row_multiset(run_replay(lakehouse, lines_df)) == Counter(
        [(date(2024, 2, 2), 1, 1, 1, 1)]
    )


def test_restart_after_any_stage_is_idempotent(lakehouse, land):
    land("first.csv", 1, 2, 2)
    lakehouse.run(["bronze"])
    lakehouse.run(["bronze", "silver"])
    for _ in range(2):
        lakehouse.run()
        for gold_df in lakehouse.read_gold().values():
            assert row_multiset(gold_df, "total_revenue", "unique_orders") == Counter(
                [(200.0, 2)]
            )


def test_failed_stage_skips_downstream_stages(spark, tmp_path):
    with pytest.raises(AnalysisException, match="landing"):
        Lakehouse(spark, str(tmp_path)).run()
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="platinum"):
        Lakehouse(spark, str(tmp_path)).run(["platinum"])
