"""Tests that estimates stay within their documented error bounds, using exact values computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tierflow.plans.audit import queries as audit
from tierflow.plans.bronze import queries as bronze
from tierflow.plans.gold import queries as gold
from tierflow.sources.datasets import dataset_path


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic tables whose cardinality far exceeds the capacity of the sketches."""
    rng, row_count = random.Random(11), 90_000
    orders = [
        rng.choices(["", "hot", "warm", "mild", str(n)], [50, 3300, 45, 15, 6590])[0]
        for n in range(row_count)
    ]
    amounts = [round(rng.lognormvariate(6, 1), 2) for _ in range(row_count)]
    days = [
        date(2024, 1, 1) + timedelta(days=rng.randrange(40)) for _ in range(row_count)
    ]
    return samples.write_data_folder(
        tmp_path_factory.mktemp("crowded"),
        bronze_lines=[samples.make_bronze_row(n, orders[n]) for n in range(row_count)],
        silver_lines=[
            samples.make_silver_row(n, orders[n], amount=amounts[n], date=days[n])
            for n in range(row_count)
        ],
        order_report=[{"index": n, "amount": amounts[n]} for n in range(row_count)],
    )


@pytest.fixture(params=["generated", "awkward", "empty", "crowded"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_table_columns(data_dir: str, name: str) -> dict[str, list]:
    return pq.read_table(dataset_path(data_dir, name)).to_pydict()


def approx_distinct_count(values) -> object:
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_column_sketches(spark, data_dir):
    expected = {
        name: (
            len(values) - values.count(None),
            values.count(None),
            approx_distinct_count(values),
        )
        for name, values in read_table_columns(data_dir, "bronze_lines").items()
    }
    assert {
        row[0]: row[1:]
        for row in bronze.approx_schema_profile(spark, data_dir).collect()
    } == expected


def test_frequent_values(spark, data_dir):
    result = bronze.approx_frequent_values(spark, data_dir).collect()
    columns = read_table_columns(data_dir, "bronze_lines")
    for name in ("order_id", "sku", "ship_city"):
        counts = Counter(value for value in columns[name] if value is not None)
        total = counts.total()
        estimates = {
            row.value: row.approx_count for row in result if row.column_name == name
        }

        assert {
            value for value, count in counts.items() if count >= 0.004 * total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= 0.002 * total
            assert abs(estimate - counts[value]) <= max(0.001 * total, 1)


def test_amount_percentiles(spark, data_dir):
    columns = read_table_columns(data_dir, "silver_lines")
    amounts = defaultdict(list)
    for amount, state in sorted(
        zip(columns["amount"], columns["ship_state"]), key=lambda row: row[0]
    ):
        amounts[state].append(amount)

    result = gold.approx_amount_quantiles(spark, data_dir).collect()

    assert (
        len({(row.ship_state, row.percentile) for row in result})
        == len(result)
        == 5 * len(amounts)
    )
    for state, percentile, count, estimate in result:
        min_rank = bisect_left(amounts[state], estimate) + 1
        max_rank = bisect_right(amounts[state], estimate)
        tolerance = count / 1000 + 1
        assert count == len(amounts[state])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_distinct_orders_from_stored_sketches(spark, data_dir):
    columns = read_table_columns(data_dir, "silver_lines")
    orders = defaultdict(list)
    orders["total", None, None] = columns["order_id"]
    for order_id, day, category in zip(
        columns["order_id"], columns["date"], columns["category"]
    ):
        for group in (
            ("day", day, None),
            ("month", day and day.replace(day=1), None),
            ("category", None, category),
        ):
            orders[group].append(order_id)

    result = {
        row[:3]: row[3:] for row in gold.approx_unique_orders(spark, data_dir).collect()
    }
    assert result == {
        group: (len(ids), approx_distinct_count(ids)) for group, ids in orders.items()
    }


def test_density_matches_exact_kde(spark, data_dir):
    amounts = np.array(
        [
            amount
            for amount in read_table_columns(data_dir, "order_report")["amount"]
            if amount is not None
        ]
    )
    curve = audit.amount_density(spark, data_dir).orderBy("point").toArrow().to_pydict()
    if not amounts.size:
        assert curve == {"point": [], "amount": [], "density": []}
        return

    points = np.linspace(amounts.min(), amounts.max(), 200)
    bandwidth = amounts.std(ddof=1) * amounts.size**-0.2
    kernel_means = [
        np.exp(-(((point - amounts) / bandwidth) ** 2) / 2).mean() for point in points
    ]
    exact = np.array(kernel_means) / (bandwidth * np.sqrt(2 * np.pi))
    assert curve["point"] == list(range(200))
    assert curve["amount"] == pytest.approx(points)
    assert curve["density"] == pytest.approx(exact, abs=0.001 * exact.max())


def test_constant_amounts_have_histogram_but_no_density(spark, tmp_path):
    folder = samples.write_data_folder(
        tmp_path, order_report=[{"index": n, "amount": 7.0} for n in range(3)]
    )
    assert audit.amount_density(spark, folder).isEmpty()
    non_empty_bins = (
        audit.amount_histogram(spark, folder).filter("row_count > 0").collect()
    )
    assert [(row.bin, row.bin_start, row.row_count) for row in non_empty_bins] == [
        (20, 7.0, 3)
    ]
