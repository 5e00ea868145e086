"""Tests comparing the generic operators with brute-force Python results on random data with skewed and null keys."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, repeat, spark_partition_id, when

from tests.support import row_multiset, create_df, get_physical_plan, shuffled_join_keys
from tierflow.operators import joins
from tierflow.operators.baskets import find_frequent_pairs
from tierflow.operators.calendars import fill_missing_dates
from tierflow.operators.components import connected_components
from tierflow.operators.dedup import earliest_per_key, latest_per_key
from tierflow.operators.periods import build_state_periods
from tierflow.operators.running import exact_quantiles, running_totals
from tierflow.sources.workspace import materialize, measure


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_treats_null_keys_as_equal_and_sorts_nulls_lowest(spark):
    df = create_df(
        spark, [(None, 1), (None, 2), ("a", None), ("a", -5), ("", 0)], "key", "at"
    )
    assert row_multiset(latest_per_key(df, ["key"], ["at"])) == Counter(
        [(None, 2), ("a", -5), ("", 0)]
    )
    assert row_multiset(earliest_per_key(df, ["key"], ["at"])) == Counter(
        [(None, 1), ("a", None), ("", 0)]
    )


def test_few_rows_with_long_values_exceed_broadcast_limit(spark):
    def make_table(string_length: int):
        return measure(
            spark.range(4).select(
                repeat(col("id").cast("string"), string_length).alias("text")
            )
        )

    assert joins.is_small(make_table(10))
    assert not joins.is_small(make_table(joins.MAX_BROADCAST_BYTES // 4))


def test_only_hot_keys_of_large_table_are_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    keys = ["hot"] * 100 + [None] * 50 + [str(i // 2) for i in range(150)]
    df = create_df(spark, [(key,) for key in keys], "key")

    joined_df = joins.join_group_stats(df, df.groupBy("key").count(), ["key"], "count")

    assert all(
        strategy in get_physical_plan(joined_df)
        for strategy in ("BroadcastHashJoin", "SortMergeJoin")
    )
    assert row_multiset(joined_df) == Counter((key, keys.count(key)) for key in keys)


@pytest.mark.parametrize("limit", [-1, 1000], ids=["large table", "small table"])
def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    keys = ["hot"] * 9 + [None, None, "rare", "unknown", "unknown"]
    lookup = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    lookup_table = measure(create_df(spark, list(lookup.items()), "key", "value"))
    joined_df = joins.join_lookup(
        create_df(spark, [(key,) for key in keys], "key"), lookup_table, ["key"]
    )
    assert row_multiset(joined_df) == Counter((key, lookup.get(key)) for key in keys)


@pytest.mark.parametrize("bulk_items", [3, 1000])
def test_frequent_pairs_match_brute_force_counts(spark, draw, bulk_items):
    baskets = [
        draw.sample(range(40), size) for size in [38, 30, 30, 12, 5, 5, *[1, 2, 3] * 15]
    ]
    items_df = create_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert row_multiset(find_frequent_pairs(items_df, bulk_items)) == expected


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_df = spark.range(200_000).select(
        lit("giant").alias("basket"), col("id").alias("item")
    )
    items_df = materialize(
        large_df.union(
            create_df(
                spark, [("small", 7), ("small", 9), ("small", -1)], "basket", "item"
            )
        )
    )
    assert row_multiset(find_frequent_pairs(items_df)) == Counter([(7, 9, 2)])


def test_frequent_pairs_avoid_shuffle_join_on_hot_item(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baskets = [range(30), *([0, 1 + i // 2] for i in range(600))]
    items_df = create_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    pairs_df = find_frequent_pairs(items_df, bulk_items=10)
    assert row_multiset(pairs_df) == Counter(
        (0, item, 2 + (item < 30)) for item in range(1, 301)
    )
    assert "basket" in shuffled_join_keys(
        pairs_df
    ) and "item_" not in shuffled_join_keys(pairs_df)


@pytest.mark.usefixtures("many_partitions")
def test_group_aggregates_keep_hot_key_spread_across_partitions(spark):
    df = spark.range(6000).withColumn(
        "key", when(col("id") >= 3000, floor(col("id") / 3))
    )
    result_df = joins.with_group_aggregates(
        df, "key", "id", 6000, size=F.count("*"), first=F.min("id")
    )
    expected = Counter(
        (i, 3000, 0) if i < 3000 else (i, 3, i // 3 * 3) for i in range(6000)
    )
    assert row_multiset(result_df, "id", "size", "first") == expected
    assert (
        max(row_multiset(result_df.select("size", spark_partition_id())).values())
        < 1000
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = list(range(30_000))
    shuffled_chain = random.Random(5).sample(range(40_000, 41_000), 1000)
    star = list(range(50_000, 52_000))
    cycle = [-1, -2, -3]
    edges = [
        *pairwise(chain),
        *pairwise(shuffled_chain),
        *[(star[900], leaf) for leaf in star],
        *pairwise([*cycle, -1]),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in row_multiset(
        connected_components(create_df(spark, [*edges, (-9, -9), (-8, None)], "a", "b"))
    ):
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=min) == [
        set(cycle),
        set(chain),
        set(shuffled_chain),
        set(star),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "few_events", [0, 80, 1000], ids=["all hot", "one hot", "none hot"]
)
@pytest.mark.parametrize(
    "states", ["xxy", "x" * 40 + "y"], ids=["short runs", "runs over several ranges"]
)
def test_state_periods_match_consecutive_runs_in_sorted_events(
    spark, draw, configure, few_events, states
):
    configure({"spark.sql.shuffle.partitions": "24"})
    keys = ["hot"] * 4 + ["a", None]
    events = [
        (draw.choice(keys), draw.randrange(3), seq_no, draw.choice(states))
        for seq_no in range(-20, 200)
    ]
    expected = Counter()
    for key in ("hot", "a", None):
        sorted_events = sorted(event[1:] for event in events if event[0] == key)
        runs = [
            (state, next(run)[0])
            for state, run in groupby(sorted_events, key=lambda event: event[2])
        ]
        for period_no, ((state, start), (next_state, end)) in enumerate(
            pairwise([*runs, (None, None)]), start=1
        ):
            expected[key, period_no, state, start, end, next_state] += 1

    events_df = create_df(spark, events + events[:30], "key", "time", "number", "state")
    assert (
        row_multiset(
            build_state_periods(events_df, ["key"], ["time", "number"], few_events)
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_carry_across_range_partitions(spark, draw):
    rows = [
        (draw.choice(["hot"] * 5 + ["a", None]), pos, draw.randrange(-5, 10))
        for pos in range(400)
    ]
    expected = Counter()
    for key in ("hot", "a", None):
        positions, amounts = zip(*[row[1:] for row in rows if row[0] == key])
        expected.update(
            (pos, cumsum, sum(amounts))
            for pos, cumsum in zip(positions, accumulate(amounts))
        )

    totals_df = running_totals(
        create_df(spark, rows, "key", "at", "amount"),
        [col("at")],
        ["amount"],
        by=["key"],
    )
    assert row_multiset(totals_df, "at", "running_amount", "total_amount") == expected


@pytest.mark.usefixtures("many_partitions")
def test_exact_quantiles_match_numpy(spark, draw):
    groups = {
        "tied": [5.0] * 200 + [draw.uniform(0, 9) for _ in range(301)],
        None: [1.0, 4.0],
        "one": [-2.5],
    }
    quantiles = {"low": 0, "p10": 0.1, "median": 0.5, "p99": 0.99, "high": 1}
    rows = [
        ("one", None),
        *[(key, value) for key, values in groups.items() for value in values],
    ]

    actual = exact_quantiles(
        create_df(spark, rows, "key", "value"), ["key"], "value", quantiles
    ).collect()

    assert {row.key: row.value_count for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(groups[row.key], list(quantiles.values()))
        )


def test_fill_missing_dates_covers_global_date_range(spark):
    counts = {
        ("a", date(2024, 2, 28)): 3,
        (None, date(2024, 2, 29)): 4,
        ("a", date(2024, 3, 1)): 5,
    }
    daily_df = create_df(
        spark, [(*key, count) for key, count in counts.items()], "key", "day", "count"
    )
    days = sorted(day for _, day in counts)
    expected = Counter(
        (key, day, counts.get((key, day), 0)) for key in ("a", None) for day in days
    )
    assert row_multiset(fill_missing_dates(daily_df, "day", by=["key"])) == expected
