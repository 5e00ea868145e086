"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, desc, when

from tests.support import row_multiset, get_physical_plan
from tierflow.operators import joins
from tierflow.operators.dedup import (
    first_per_key,
    latest_per_key,
    split_unique_and_deduplicated,
)
from tierflow.plans.audit import queries as audit
from tierflow.plans.bronze import queries as bronze
from tierflow.plans.gold import queries as gold
from tierflow.plans.gold import sales
from tierflow.plans.silver import queries as silver
from tierflow.plans.silver.rebuild import current_lines
from tierflow.sources.datasets import bronze_lines, silver_lines

COLUMNS_READ = {
    bronze.stage_reconcile: {
        "order_id",
        "sku",
        "ingest_timestamp",
        "index",
        "source_file",
        "amount",
    },
    bronze.late_arrival_audit: {
        "order_id",
        "sku",
        "ingest_timestamp",
        "index",
        "source_file",
        "date",
    },
    bronze.status_transitions: {
        "order_id",
        "sku",
        "ingest_timestamp",
        "index",
        "source_file",
        "status",
    },
    bronze.type_census: {"ship_postal_code", "qty", "amount"},
    silver.source_file_quality: {
        "source_file",
        "order_id",
        "sku",
        "date",
        "qty",
        "amount",
    },
    gold.gold_net_revenue: {"date", "status", "order_id", "qty", "amount"},
    gold.gold_dashboard_cube: {
        "category",
        "status",
        "fulfilment",
        "ship_state",
        "order_id",
        "qty",
        "amount",
    },
    gold.promotion_code_revenue: {"promotion_ids", "order_id", "amount"},
    audit.courier_crosstab: {"fulfilment", "courier_status"},
    audit.courier_crosstab_wide: {"fulfilment", "courier_status"},
    audit.top_states: {"ship_state", "order_id", "amount"},
}


def columns_read(plan: str) -> set[str]:
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


@pytest.mark.parametrize("query", COLUMNS_READ, ids=lambda query: query.__name__)
def test_report_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, generated_dir, query, monkeypatch
):
    # Skip checkpointing, which would truncate the lineage and hide the file scan.
    monkeypatch.setattr("tierflow.plans.audit.breakdowns.materialize", lambda df: df)
    plan = get_physical_plan(query(spark, generated_dir))
    assert columns_read(plan) == COLUMNS_READ[query]
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_filters_are_pushed_down_to_scan(spark, generated_dir):
    assert "PushedFilters: [IsNull(amount)]" in get_physical_plan(
        audit.null_amount_by_status(spark, generated_dir)
    )


def test_distinct_order_count_partitions_by_order_id_to_avoid_category_skew(
    spark, generated_dir
):
    plan = get_physical_plan(sales.category_revenue(silver_lines(spark, generated_dir)))
    assert columns_read(plan) == {"category", "order_id", "qty", "amount"}
    assert re.search(r"hashpartitioning\(category#\d+, order_id#\d+", plan)


def test_cleaning_and_deduplication_use_one_shuffle(spark, generated_dir):
    assert (
        get_physical_plan(current_lines(bronze_lines(spark, generated_dir))).count(
            "Exchange"
        )
        == 1
    )


def test_latest_per_key_shuffles_one_row_per_task_for_hot_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 30_000, numPartitions=4).withColumn("key", col("id") >= 0)
    latest_df = latest_per_key(df, ["key"], ["id"])
    assert [row.id for row in latest_df.collect()] == [29_999]

    node = latest_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 4


def test_first_per_key_shuffles_one_row_per_task_for_each_hot_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    key = when(col("id") < 100, col("id")).when(col("id") % 2 == 0, -1)
    first_df = first_per_key(
        spark.range(0, 30_000, numPartitions=4).withColumn("key", key),
        ["key"],
        [desc("id")],
    )
    assert sorted(row.id for row in first_df.collect()) == [*range(100), 29_998, 29_999]

    def count_shuffle_records(node) -> int:
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        count_shuffle_records(first_df._jdf.queryExecution().executedPlan())
        == 100 + 2 * 4
    )


@pytest.mark.parametrize(
    ("words", "spared"),
    [(2**19, range(11_900, 12_001)), (128, range(9_000, 11_900)), (4, range(1))],
    ids=["roomy sieve", "crowded sieve", "full sieve"],
)
def test_unique_keys_skip_window_when_mixed_with_hot_and_null_keys(
    spark, monkeypatch, words, spared
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    key = when(col("id") < 14_000, col("id") % 13_000).when(col("id") % 2 == 0, -1)
    df = spark.range(0, 30_000, numPartitions=4).withColumn("key", key)

    unique_df, deduplicated_df = split_unique_and_deduplicated(
        df, ["key"], [desc("id")]
    )

    assert row_multiset(unique_df) + row_multiset(deduplicated_df) == row_multiset(
        latest_per_key(df, ["key"], ["id"])
    )
    assert unique_df.count() in spared and "Window" not in get_physical_plan(unique_df)
