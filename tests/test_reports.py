"""Tests for publishing and refreshing Gold tables and audit reports, and for report sort order."""

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, isnull, udf

from tests.samples import create_silver_df, make_silver_row, timestamp_at_hour
from tests.support import assert_same_table, row_multiset, run_sql, table_to_tuples
from tierflow.catalog import QUERIES
from tierflow.errors import ConfigurationError
from tierflow.plans.audit import breakdowns
from tierflow.plans.audit import queries as audit
from tierflow.plans.audit import sql as audit_sql
from tierflow.plans.audit.publishing import publish_audit
from tierflow.plans.audit.tallies import build_lazy_aggregator
from tierflow.plans.gold import queries as gold
from tierflow.plans.gold import refresh, sales
from tierflow.plans.gold import sql as gold_sql
from tierflow.plans.gold.publishing import publish_gold
from tierflow.plans.gold.reports import REPORTS, publish_reports
from tierflow.plans.landing import queries as landing
from tierflow.plans.silver.merging import delete_lines, merge_lines, apply_upserts
from tierflow.plans.silver.rebuild import write_silver
from tierflow.session import run_concurrently
from tierflow.sources.datasets import (
    dataset_path,
    order_report,
    silver_lines,
    silver_updates,
)
from tierflow.sources.tables import read_table


def nulls_first(value):
    return (value is not None, value)


def nulls_last(value):
    return (value is None, value)


SORT_KEYS = {
    gold.gold_daily_revenue: lambda row: nulls_first(row.date),
    gold.gold_category_revenue: lambda row: -row.total_revenue,
    gold.gold_status_fulfillment: lambda row: (
        nulls_first(row.status),
        nulls_first(row.fulfilment),
    ),
    audit.missing_audit: lambda row: -row.missing_count,
    audit.null_amount_by_status: lambda row: -row.missing_rows,
    audit.value_counts: lambda row: (row.column_name, -row.row_count),
    audit.status_revenue: lambda row: -row.revenue,
    audit.category_profile: lambda row: -row.revenue,
    audit.duplicate_rows: lambda row: (nulls_last(row.order_id), nulls_last(row.sku)),
    landing.report_split_by_day: lambda row: row.sort_date,
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_report_is_sorted(spark, awkward_dir, query):
    keys = [SORT_KEYS[query](row) for row in query(spark, awkward_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_publish_gold_is_idempotent(spark, awkward_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tierflow")
    for _ in range(2):
        publish_gold(spark, dataset_path(awkward_dir, "silver_lines"), str(tmp_path))

    reference_sql = {
        "daily_revenue": gold_sql.DAILY_REVENUE,
        "category_revenue": gold_sql.CATEGORY_REVENUE,
        "status_fulfillment": gold_sql.STATUS_FULFILLMENT,
    }
    for name, statement in reference_sql.items():
        assert_same_table(
            read_table(spark, str(tmp_path / name)), run_sql(awkward_dir, statement)
        )
        previews = [message for message in caplog.messages if message.startswith(name)]
        assert [preview.count("total_revenue") for preview in previews] == [5, 5]


def test_publish_audit_writes_every_report(spark, awkward_dir, tmp_path):
    publish_audit(order_report(spark, awkward_dir), str(tmp_path))
    reference_sql = {
        "schema_profile": audit_sql.COLUMN_PROFILE,
        "missing_values": audit_sql.MISSING_VALUES,
        "duplicates": audit_sql.DUPLICATE_COUNTS,
        "dates": audit_sql.DATE_COVERAGE,
        "numeric_summary": audit_sql.NUMERIC_SUMMARY,
        "value_counts": audit_sql.VALUE_COUNTS,
        "amount_histogram": audit_sql.AMOUNT_HISTOGRAM,
        "status_revenue": audit_sql.REVENUE_BY_STATUS,
        "category_revenue": audit_sql.REVENUE_BY_CATEGORY,
        "courier_crosstab": audit_sql.COURIER_CROSSTAB,
    }
    assert {report_dir.name for report_dir in tmp_path.glob("[a-z]*")} == {
        *reference_sql,
        "state_revenue",
    }
    for name, statement in reference_sql.items():
        assert_same_table(
            read_table(spark, str(tmp_path / name)), run_sql(awkward_dir, statement)
        )


def test_publish_audit_scans_export_three_times(spark, awkward_dir, tmp_path):
    export_df = order_report(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    publish_audit(export_df.filter(count_rows_udf()), str(tmp_path)).collect()
    assert rows_read.value == 3 * export_df.count()


def test_wide_crosstab_has_one_column_per_courier_status(spark, monkeypatch):
    pairs = [
        ("Seller", "Shipped"),
        ("Seller", "shipped"),
        ("Seller", "Lost at Sea"),
        ("Seller", ""),
        ("Seller", None),
    ]
    rows = [
        make_silver_row(0, fulfilment=fulfilment, courier_status=status)
        for fulfilment, status in [*pairs, ("Platform", "Shipped")]
    ]
    aggregator = build_lazy_aggregator(create_silver_df(spark, rows))

    wide_df = breakdowns.wide_crosstab(aggregator)
    assert wide_df.columns[2:] == [
        "column__1_pct",
        "lost_at_sea_pct",
        "shipped__3_pct",
        "shipped__4_pct",
    ]
    assert sorted(table_to_tuples(wide_df.toArrow())) == [
        ("Platform", 1, 0, 0, 100, 0),
        ("Seller", 4, 25, 25, 25, 25),
    ]
    monkeypatch.setattr(breakdowns, "MAX_HEADINGS", 3)
    with pytest.raises(ConfigurationError, match="too many"):
        breakdowns.wide_crosstab(aggregator)


def test_reports_after_two_silver_merges_match_queries_on_unversioned_data(
    spark, awkward_dir, tmp_path
):
    lines_df = silver_lines(spark, awkward_dir)
    updates_df = silver_updates(spark, awkward_dir)
    versioned_dir = str(tmp_path / "versioned")
    plain_dir = str(tmp_path / "plain")
    silver = write_silver(lines_df, dataset_path(versioned_dir, "silver_lines"))
    for batch_df in (
        updates_df.filter(col("ingest_timestamp") > timestamp_at_hour(660)),
        updates_df,
    ):
        merge_lines(silver, batch_df)
    apply_upserts(lines_df, updates_df).replace("", None, "category").write.parquet(
        dataset_path(plain_dir, "silver_lines")
    )

    published_reports = publish_reports(
        spark, silver.path, str(tmp_path / "reports"), list(REPORTS)
    )
    expected = dict(
        zip(
            REPORTS,
            run_concurrently(
                spark, lambda name: QUERIES[name](spark, plain_dir).toArrow(), REPORTS
            ),
        )
    )
    for name, expected_table in expected.items():
        assert_same_table(published_reports[name], expected_table)
    assert_same_table(
        gold.gold_daily_revenue(spark, versioned_dir), expected["gold_daily_revenue"]
    )
    with pytest.raises(ValueError, match="horoscope"):
        publish_reports(spark, silver.path, str(tmp_path / "reports"), ["horoscope"])


@pytest.fixture
def silver(spark, tmp_path):
    rows = [
        make_silver_row(1, "A", sku="S1", status="Pending", date=date(2024, 1, 1)),
        make_silver_row(2, "A", sku="S2", status="Pending", date=date(2024, 1, 2)),
        make_silver_row(3, "B", status="Returned", date=None),
        make_silver_row(4, None, date=date(2024, 1, 3)),
    ]
    return write_silver(create_silver_df(spark, rows), str(tmp_path / "silver"))


def test_incremental_refresh_recomputes_only_affected_days(spark, silver, tmp_path):
    daily_path = str(tmp_path / "daily")
    refresh.refresh_daily_revenue(silver, daily_path)
    merge_lines(
        silver, create_silver_df(spark, [make_silver_row(9, "A", sku="S1", date=None)])
    )

    files = refresh.refresh_daily_revenue(silver, daily_path).inputFiles()

    expected = [(None, 2, 1), (date(2024, 1, 2), 1, 0), (date(2024, 1, 3), 0, 0)]
    assert row_multiset(
        spark.read.parquet(daily_path), "date", "unique_orders", refresh.SILVER_VERSION
    ) == Counter(expected)
    assert refresh.refresh_daily_revenue(silver, daily_path).inputFiles() == files


def test_changes_include_only_lines_or_orders_affected_by_merge(spark, silver):
    old_version = silver.version()
    new_version = merge_lines(
        silver, create_silver_df(spark, [make_silver_row(9, "A", sku="S1")])
    )
    assert [
        sorted(row_multiset(df))
        for df in silver.changes(old_version, new_version, ["index"])
    ] == [[(1,)], [(9,)]]
    changes_by_order = silver.changes(
        old_version, new_version, ["index"], by=["order_id"]
    )
    assert [sorted(row_multiset(df)) for df in changes_by_order] == [
        [(1,), (2,)],
        [(2,), (9,)],
    ]


@pytest.mark.parametrize(
    ("catch_up", "rebuild"),
    [
        (refresh.refresh_daily_revenue, sales.daily_revenue),
        (refresh.refresh_status_fulfillment, sales.status_fulfillment),
    ],
)
def test_incremental_refresh_matches_full_rebuild_after_changes(
    spark, silver, tmp_path, catch_up, rebuild
):
    def assert_refresh_matches_rebuild() -> None:
        expected_df = rebuild(silver.read())
        assert_same_table(
            catch_up(silver, str(tmp_path / "gold")).select(*expected_df.columns),
            expected_df,
        )

    assert_refresh_matches_rebuild()
    merge_lines(
        silver,
        create_silver_df(
            spark,
            [make_silver_row(8, "A", sku="S1", amount=0.1), make_silver_row(9, "B")],
        ),
    )
    delete_lines(silver, isnull("order_id"))
    assert_refresh_matches_rebuild()
    silver.restore(0)
    assert_refresh_matches_rebuild()
