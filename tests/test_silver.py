"""Tests for Silver rebuilds, merges, quality checks and reads."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, sha2

from tests.samples import (
    create_silver_df,
    make_silver_row,
    timestamp_at_hour,
    make_bronze_row,
    create_bronze_df,
)
from tests.support import (
    assert_same_table,
    row_multiset,
    parquet_row_counts,
    max_partition_rows,
    get_physical_plan,
    run_sql,
    sorts_before_shuffle,
    values,
    work_done,
)
from tierflow.errors import SchemaMismatchError
from tierflow.plans.silver import concurrency, enrichment, queries, sql, withdrawal
from tierflow.plans.silver.cleaning import clean_rows
from tierflow.plans.silver.merging import delete_lines, merge_lines, apply_upserts
from tierflow.plans.silver.quarantine import quarantine_rows
from tierflow.plans.silver.rebuild import (
    SILVER_LAYOUT,
    current_lines,
    rebuild_silver,
    write_silver,
)
from tierflow.plans.silver.withdrawal import withdraw_files
from tierflow.sources.datasets import (
    bronze_lines,
    dataset_path,
    silver_lines,
    silver_updates,
)
from tierflow.sources.folders import Folder
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable


@pytest.fixture
def silver(spark, tmp_path):
    rows = [
        make_silver_row(1, "A"),
        make_silver_row(2, "B"),
        make_silver_row(3, "C", category="Jacket"),
    ]
    return write_silver(create_silver_df(spark, rows), str(tmp_path / "silver"))


def test_rebuild_is_idempotent_and_reports_removed_rows(spark, awkward_dir, tmp_path):
    bronze_path = dataset_path(awkward_dir, "bronze_lines")
    first_report, second_report = (
        rebuild_silver(spark, bronze_path, str(tmp_path)) for _ in range(2)
    )

    expected = run_sql(awkward_dir, sql.CURRENT_LINES)
    assert_same_table(read_table(spark, str(tmp_path)), expected)
    assert first_report == second_report
    assert (first_report.bronze_rows, first_report.rows_removed) == (
        790,
        790 - expected.num_rows,
    )


def test_dedup_with_null_index_is_order_independent(spark):
    rows = [make_bronze_row(None, amount=str(amount)) for amount in range(5)]
    assert row_multiset(current_lines(create_bronze_df(spark, rows))) == row_multiset(
        current_lines(create_bronze_df(spark, rows[::-1]))
    )


def test_dedup_bounds_partition_size_and_sorts_only_after_shuffle(spark, task_rows):
    deduped_df = current_lines(
        create_bronze_df(spark, [make_bronze_row(n, str(n // 2)) for n in range(2000)])
    )
    assert values(deduped_df, "index") == list(range(1, 2000, 2))
    assert max_partition_rows(deduped_df) <= task_rows and not sorts_before_shuffle(
        deduped_df
    )


def test_cleaning_gives_same_result_for_inferred_and_string_types(spark):
    string_df = create_bronze_df(
        spark, [make_bronze_row(1, ship_postal_code="40008100.0", b2b="True")]
    )
    inferred_types = {
        "qty": "int",
        "amount": "double",
        "ship_postal_code": "double",
        "b2b": "boolean",
    }
    typed_df = string_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in inferred_types.items()}
    )
    assert_same_table(clean_rows(typed_df), clean_rows(string_df))


def test_merge_replaces_entire_rows_and_ignores_stale_and_tied_updates(spark, silver):
    updates = [
        make_silver_row(
            4, "A", category="Knitwear", qty=None, ingest_timestamp=timestamp_at_hour(2)
        ),
        make_silver_row(5, "A", qty=5, ingest_timestamp=timestamp_at_hour(1)),
        make_silver_row(2, "B", qty=6),
        make_silver_row(6, "C", qty=7, ingest_timestamp=timestamp_at_hour(-1)),
        make_silver_row(7, None, category=""),
    ]
    merge_lines(silver, create_silver_df(spark, updates))
    assert row_multiset(
        silver.read(), "order_id", "index", "category", "qty"
    ) == Counter(
        [
            ("A", 4, "Knitwear", None),
            ("B", 2, "Tunic", 1),
            ("C", 3, "Jacket", 1),
            (None, 7, None, 1),
        ]
    )


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    silver = write_silver(silver_lines(spark, awkward_dir), str(tmp_path))
    updates_df = silver_updates(spark, awkward_dir)
    is_after_cutoff = col("ingest_timestamp") > timestamp_at_hour(660)
    for batch_df in (
        updates_df.filter(is_after_cutoff),
        updates_df.filter(~is_after_cutoff),
        updates_df,
    ):
        merge_lines(silver, batch_df)
    assert_same_table(silver.read(), run_sql(awkward_dir, sql.MERGED_LINES))


def test_upsert_bounds_partition_size_and_keeps_existing_rows_on_ties(spark, task_rows):
    existing_df = create_silver_df(
        spark, [make_silver_row(n, str(n)) for n in range(1000)]
    )
    updates_df = create_silver_df(
        spark, [make_silver_row(n + n % 2, str(n), qty=2) for n in range(1000)]
    )
    merged_df = apply_upserts(existing_df, updates_df)
    assert row_multiset(merged_df, "order_id", "qty") == Counter(
        (str(n), 1 + n % 2) for n in range(1000)
    )
    assert max_partition_rows(merged_df) <= task_rows and not sorts_before_shuffle(
        merged_df
    )


def test_upsert_shuffles_only_hashes_of_unchanged_rows(spark, sieve_few_rows):
    existing_df = create_silver_df(
        spark, [make_silver_row(n, str(n)) for n in range(2000)]
    ).withColumn("asin", sha2("order_id", 512))
    with work_done(spark) as full_shuffle_metrics:
        row_multiset(existing_df.repartition(8, "order_id"))
    with work_done(spark) as merge_metrics:
        merged_rows = row_multiset(
            apply_upserts(
                existing_df,
                create_silver_df(spark, [make_silver_row(2000, "7")]),
                layout=SILVER_LAYOUT,
            )
        )
    assert (
        len(merged_rows) == 2000
        and merge_metrics["bytes_shuffled"] < full_shuffle_metrics["bytes_shuffled"] / 3
    )


@pytest.mark.parametrize(
    "layout", [None, SILVER_LAYOUT], ids=["unarranged", "arranged"]
)
def test_upsert_handles_null_keys_duplicates_and_ties(
    spark, tmp_path, sieve_few_rows, layout
):
    retained_rows = [make_silver_row(n, str(n)) for n in range(10, 200)]
    retained_rows += [
        make_silver_row(2, "twice"),
        make_silver_row(3, None),
        make_silver_row(4, "S1-M", sku=None),
        make_silver_row(5, "", date=None),
    ]
    superseded_rows = [
        make_silver_row(1, "twice", category="Jacket"),
        make_silver_row(3, None),
        make_silver_row(6, None, sku=None),
    ]
    applied_updates = [
        make_silver_row(7, None, sku=None, category=None),
        make_silver_row(8, "new"),
    ]
    ignored_updates = [
        make_silver_row(10, "10", qty=9),
        make_silver_row(999, "11", ingest_timestamp=None),
    ]
    silver = write_silver(
        create_silver_df(spark, retained_rows + superseded_rows), str(tmp_path)
    )

    merged_df = apply_upserts(
        silver.read(),
        create_silver_df(spark, applied_updates + ignored_updates),
        layout=layout,
    )

    assert row_multiset(merged_df) == row_multiset(
        create_silver_df(spark, retained_rows + applied_updates)
    )


def test_prepartitioned_rows_are_written_without_reshuffling(
    spark, tmp_path, sieve_few_rows
):
    existing_df = create_silver_df(
        spark, [make_silver_row(n, str(n), category=str(n % 2)) for n in range(2000)]
    )
    updates_df = create_silver_df(
        spark,
        [
            make_silver_row(n + 1, str(n), category=str(n % 2))
            for n in range(1995, 2500)
        ],
    )
    with work_done(spark) as initial_write_metrics:
        silver = write_silver(existing_df, str(tmp_path))
    merged_df = apply_upserts(silver.read(), updates_df, layout=SILVER_LAYOUT)

    with work_done(spark) as rewrite_metrics:
        write_silver(merged_df, silver.path, is_unique=True, is_arranged=True)

    assert row_multiset(silver.read()) == row_multiset(
        existing_df.filter("index < 1995")
    ) + row_multiset(updates_df)
    assert (
        rewrite_metrics["bytes_shuffled"] < initial_write_metrics["bytes_shuffled"] / 20
        and len(silver.read().inputFiles()) <= 4
    )


def test_delete_evaluates_predicate_on_merged_rows(spark, silver):
    merge_lines(
        silver,
        create_silver_df(
            spark, [make_silver_row(9, "A", date=date(2024, 2, 2), qty=None)]
        ),
    )
    delete_lines(silver, (col("qty") == 1) & (col("category") == "Tunic"))
    assert values(silver.read(), "index") == [3, 9]


def test_merge_writes_batch_without_reading_or_rewriting_existing_rows(spark, tmp_path):
    rows = [make_silver_row(n, str(n)) for n in range(1200)]
    silver = write_silver(create_silver_df(spark, rows), str(tmp_path))
    snapshot = {file: file.read_bytes() for file in parquet_row_counts(tmp_path)}

    for batch_size in (20, 20, 200):
        counts_before = parquet_row_counts(tmp_path)
        for file in snapshot:
            file.write_text("made unreadable for this test")
        merge_lines(
            silver,
            create_silver_df(
                spark,
                [
                    row | {"ingest_timestamp": timestamp_at_hour(1), "qty": 2}
                    for row in rows[:batch_size]
                ],
            ),
        )
        for file, content in snapshot.items():
            file.write_bytes(content)
        assert (
            sum(parquet_row_counts(tmp_path).values()) - sum(counts_before.values())
            == batch_size
        )

    assert row_multiset(silver.read(), "qty") == {(1,): 1000, (2,): 200}
    assert "LeftAnti, BuildRight" in get_physical_plan(silver.read())


def test_rebuild_and_merge_preserve_very_long_categories(spark, tmp_path):
    first_category = "é/" * 2500
    second_category = "é/" * 2500 + "x"
    create_bronze_df(
        spark, [make_bronze_row(1, "A", category=first_category)]
    ).write.parquet(str(tmp_path / "bronze"))
    silver = VersionedTable(spark, str(tmp_path / "silver"))
    rebuild_silver(spark, str(tmp_path / "bronze"), silver.path)
    merge_lines(
        silver,
        create_silver_df(spark, [make_silver_row(2, "B", category=second_category)]),
    )
    assert values(silver.read(), "category") == [first_category, second_category]


def test_withdrawn_files_are_excluded_from_later_withdrawals_and_rebuilds(
    spark, tmp_path
):
    rows = [
        make_bronze_row(n, "A", amount=str(n), source_file=f"{n}.csv")
        for n in (1, 2, 3)
    ]
    rows += [
        make_bronze_row(4, None, source_file="3.csv"),
        make_bronze_row(5, "B", source_file="1.csv"),
    ]
    bronze_df = create_bronze_df(spark, rows)
    silver = VersionedTable(spark, str(tmp_path / "silver"))
    bronze_df.write.parquet(str(tmp_path / "bronze"))
    rebuild_silver(spark, str(tmp_path / "bronze"), silver.path)

    def withdraw(source_file: str) -> Counter:
        changes_df = withdraw_files(
            bronze_df, silver, bronze_df.filter(col("source_file") == source_file)
        )
        return row_multiset(
            changes_df, "order_id", "action", "old_amount", "new_amount"
        )

    assert not withdraw("2.csv")
    assert withdraw("3.csv") == Counter(
        [("A", "reverted", 3.0, 1.0), (None, "removed", 100.0, None)]
    )
    assert not withdraw("3.csv")
    assert (silver.version().number, values(silver.read(), "index")) == (1, [1, 5])
    rebuild_silver(spark, str(tmp_path / "bronze"), silver.path)
    assert row_multiset(silver.read(2)) == row_multiset(silver.read(1))


def test_rebuild_counts_bronze_rows_without_extra_scan(spark, tmp_path):
    create_bronze_df(
        spark, [make_bronze_row(n, str(n // 10)) for n in range(1000)]
    ).write.parquet(str(tmp_path / "bronze"))
    with work_done(spark) as metrics:
        report = rebuild_silver(
            spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
        )
    assert (report.bronze_rows, report.silver_rows, metrics["rows_read"]) == (
        1000,
        100,
        2 * 1000 + 100,
    )


def test_withdrawal_scans_bronze_once_with_skewed_null_and_duplicate_keys(
    spark, tmp_path
):
    rows = [make_bronze_row(n, "unaffected") for n in range(20_000)] + [
        make_bronze_row(n, None) for n in range(20_000, 22_000)
    ]
    rows += [
        make_bronze_row(30_000, None, source_file="2.csv"),
        *[make_bronze_row(30_001, "", sku=None, source_file="2.csv")] * 2,
    ]
    create_bronze_df(spark, rows).write.parquet(str(tmp_path / "bronze"))
    bronze_df = read_table(spark, str(tmp_path / "bronze"))
    silver = VersionedTable(spark, str(tmp_path / "silver"))
    assert rebuild_silver(
        spark, str(tmp_path / "bronze"), silver.path
    ).bronze_rows == len(rows)

    with work_done(spark) as metrics:
        changes_df = withdraw_files(
            bronze_df, silver, create_bronze_df(spark, rows[-1:])
        )

    assert row_multiset(changes_df, "order_id", "action", "new_index") == {
        (None, "reverted", 21_999): 1,
        ("", "removed", None): 1,
    }
    assert len(rows) <= metrics["rows_read"] < 1.5 * len(rows)


def test_large_withdrawal_prefilters_bronze_before_shuffle(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    rows = [make_bronze_row(n, str(n), source_file="1.csv") for n in range(200)]
    rows += [
        make_bronze_row(200, "7", source_file="2.csv"),
        make_bronze_row(201, None, source_file="2.csv"),
    ]
    bronze_df = create_bronze_df(spark, rows)
    silver = write_silver(current_lines(bronze_df), str(tmp_path))
    plans = []

    def capture_plan(candidates_df, order):
        plans.append(get_physical_plan(candidates_df))
        return current_lines(candidates_df, order)

    monkeypatch.setattr(withdrawal, "current_lines", capture_plan)
    changes_df = withdraw_files(
        bronze_df, silver, bronze_df.filter(col("source_file") == "2.csv")
    )

    assert row_multiset(changes_df, "order_id", "action", "new_index") == Counter(
        [("7", "reverted", 7), (None, "removed", None)]
    )
    first_join = [line for line in plans[0].splitlines() if "Join" in line][-1]
    assert "BroadcastHashJoin" in first_join and "LeftSemi" in first_join


def test_compaction_writes_one_file_per_small_category_and_preserves_totals(
    spark, data_dir
):
    report_df = queries.silver_compaction(spark, data_dir)
    merged_totals_sql = f"SELECT * EXCLUDE (version) FROM ({sql.CATEGORY_TOTALS_BY_VERSION}) WHERE version = 2"
    expected = run_sql(data_dir, merged_totals_sql)
    assert_same_table(report_df.select(*expected.column_names), expected)
    rows = report_df.collect()
    assert all(row.files_after == 1 and row.bytes_after > 0 for row in rows)
    assert all(
        row.old_files == sum(other.files_before for other in rows) for row in rows
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("size"),
        lambda df: df.withColumn("note", lit("")),
        lambda df: df.withColumn("qty", col("qty").cast("string")),
    ],
    ids=["missing column", "extra column", "other type"],
)
def test_merge_rejects_schema_mismatch(spark, silver, change):
    with pytest.raises(SchemaMismatchError):
        merge_lines(silver, change(create_silver_df(spark, [make_silver_row(9)])))
    assert silver.version().number == 0


def test_merge_retries_commit_conflict_without_rewriting_data(
    spark, silver, monkeypatch
):
    original_rename = Folder.rename

    def rename_after_concurrent_commit(
        folder: Folder, name: str, new_name: str
    ) -> bool:
        if new_name.endswith("=1"):
            monkeypatch.undo()
            merge_lines(
                VersionedTable(spark, silver.path),
                create_silver_df(spark, [make_silver_row(8, "B")]),
            )
        return original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_after_concurrent_commit)
    assert (
        merge_lines(silver, create_silver_df(spark, [make_silver_row(9, "A")])).number
        == 2
    )
    assert values(silver.read(1), "index") == [1, 3, 8]
    assert values(silver.read(), "index") == [3, 8, 9]
    assert sum(parquet_row_counts(silver.path).values()) == 5


def test_concurrent_access_has_no_lost_updates_or_partial_reads(spark, data_dir):
    jobs = {
        row.job: row
        for row in queries.silver_concurrent_access(spark, data_dir).collect()
    }

    assert all(job.is_whole and job.lost_updates == 0 for job in jobs.values())
    assert jobs.pop(concurrency.READER).committed_version is None
    assert sorted(job.committed_version for job in jobs.values()) == [1, 2, 3]
    latest_job = max(jobs.values(), key=lambda job: job.read_version)
    amounts = run_sql(data_dir, sql.MERGED_LINES)["amount"].to_pylist()
    assert (latest_job.row_count, latest_job.total_revenue) == (
        len(amounts),
        pytest.approx(sum(amounts), abs=0.01),
    )


def test_history_reports_row_count_per_version(spark, awkward_dir):
    expected_counts = Counter()
    for group in run_sql(awkward_dir, sql.CATEGORY_TOTALS_BY_VERSION).to_pylist():
        expected_counts[group["version"]] += group["row_count"]

    history = queries.silver_history(spark, awkward_dir).collect()

    assert [(row.version, row.row_count) for row in history] == sorted(
        expected_counts.items()
    )
    assert [row.operation for row in history] == ["overwrite", "merge", "merge"]
    assert history[0].committed_at < history[1].committed_at < history[2].committed_at


def test_unmerged_updates_are_reported_as_lost(spark, silver):
    feed_df = create_silver_df(
        spark,
        [
            make_silver_row(1, "A"),
            make_silver_row(0, "B"),
            make_silver_row(9, "C"),
            make_silver_row(10, "D"),
        ],
    )
    assert row_multiset(
        concurrency.lost_updates(silver.read(), {"feed": feed_df})
    ) == Counter([("feed", 2)])


def test_read_partition_prunes_other_partitions(spark, tmp_path):
    df = create_silver_df(
        spark,
        [
            make_silver_row(1, "A", size="M"),
            make_silver_row(2, "B", size="m"),
            make_silver_row(3, "C"),
        ],
    )
    silver = write_silver(df, str(tmp_path), Layout(partition_by=["size"]))
    for file in parquet_row_counts(silver.path):
        if file.parent.name != "size_label=M":
            file.write_text("made unreadable for this test")

    assert values(silver.read_partition("M"), "index") == [1]
    assert silver.read_partition("XL").isEmpty()


def test_quarantine_splits_input_without_losing_rows(spark, awkward_dir, tmp_path):
    bronze_df = bronze_lines(spark, awkward_dir)
    paths = (str(tmp_path / "accepted"), str(tmp_path / "quarantine"))
    report = quarantine_rows(bronze_df, *paths)

    accepted_df, quarantined_df = (read_table(spark, path) for path in paths)
    assert row_multiset(accepted_df) + row_multiset(
        quarantined_df.drop("reasons")
    ) == row_multiset(bronze_df)
    quality_by_file = run_sql(awkward_dir, sql.QUALITY_BY_FILE).to_pydict()
    assert report.quarantined_rows == sum(quality_by_file["bad_rows"])
    reasons = ("missing_key", "bad_date", "bad_qty", "bad_amount")
    assert report.rows_by_reason == {
        reason: sum(quality_by_file[reason]) for reason in reasons
    }


def test_drop_policy_removes_only_incomplete_addresses(spark, awkward_dir):
    silver_df = silver_lines(spark, awkward_dir)
    complete_df = enrichment.apply_address_policy(silver_df, "drop")

    assert row_multiset(complete_df) == row_multiset(
        enrichment.apply_address_policy(silver_df, "label").filter("address_complete")
    )
    assert (
        0
        < complete_df.count()
        == silver_df.count() - enrichment.count_incomplete_addresses(silver_df)
    )
    with pytest.raises(ValueError, match="guess"):
        enrichment.apply_address_policy(silver_df, "guess")
