"""Tests for publishing Gold tables from a Silver table that has changed since its snapshot."""

import pytest
from pyspark.sql.functions import col

from tests.samples import create_silver_df, make_silver_row
from tests.support import assert_same_table, fail_once, work_done
from tierflow.plans.gold import publishing
from tierflow.plans.gold.publishing import GOLD_TABLES, publish_gold
from tierflow.plans.silver.merging import delete_lines
from tierflow.plans.silver.rebuild import write_silver

LINE_COUNT = 2000


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    rows = [make_silver_row(n, str(n // 2), sku=str(n)) for n in range(LINE_COUNT)]
    rows += [
        make_silver_row(LINE_COUNT, None, category=None, date=None, qty=None),
        make_silver_row(LINE_COUNT + 1, "", fulfilment=None),
    ]
    table = write_silver(
        create_silver_df(spark, rows), str(tmp_path_factory.mktemp("silver"))
    )
    delete_lines(table, col("index") < 3)
    return table


def test_silver_changes_are_applied_once_for_all_gold_tables(spark, silver, tmp_path):
    with work_done(spark) as metrics:
        published_tables = publish_gold(
            spark, silver.path, str(tmp_path), list(GOLD_TABLES)
        )

    assert LINE_COUNT < metrics["rows_read"] < 3 * LINE_COUNT
    for name, table_spec in GOLD_TABLES.items():
        assert_same_table(published_tables[name], table_spec.build(silver.read()))


def test_failed_publish_unpersists_cached_data(spark, silver, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "publish", fail_once(publishing.publish))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(OSError, match="planned"):
        publish_gold(spark, silver.path, str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
