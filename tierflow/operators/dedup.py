"""Deduplication and top-N selection by key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tierflow.operators.joins import build_bloom_filter, bloom_false_positive_rate
from tierflow.sources.workspace import measure

# Target rows per sort task. This many order lines take about 250 MB in memory, but only 12 MB as Parquet.
ROWS_PER_TASK = 400_000

# Fewer rows do not justify a separate task. Beyond the task limit, scheduling overhead costs more than spilling.
_MIN_ROWS_PER_TASK = 10_000
_MAX_TASKS = 100_000

# Keys are counted in hash buckets. A bucket is hot above twice the median row count plus _MIN_HOT_ROWS.
_BUCKETS = 4096
_MIN_HOT_ROWS = 1000

# Bloom filtering costs an extra scan, so it must keep at least this fraction of rows out of the shuffle.
_MIN_SHUFFLE_SAVINGS_RATIO = 0.25


@dataclass(frozen=True)
class KeyCounts:
    """Skew statistics: the row count of non-hot keys (or an upper bound), and the row count and buckets of hot keys."""

    ordinary_rows: int
    hot_rows: int = 0
    hot_buckets: Sequence[int] = ()


def count_keys(rows: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Count rows and detect hot keys in one pass over the key columns."""
    sizes = dict(rows.groupBy(_bucket(keys)).count().collect())
    median_size = median(sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS))
    hot_threshold = median_size + min(median_size + _MIN_HOT_ROWS, ROWS_PER_TASK)
    hot_sizes = {
        bucket_id: size for bucket_id, size in sizes.items() if size > hot_threshold
    }
    return KeyCounts(
        sum(sizes.values()) - sum(hot_sizes.values()),
        sum(hot_sizes.values()),
        sorted(hot_sizes),
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `position`.

    Spark plans a filter on row_number as a WindowGroupLimit on both sides of the shuffle, so each map task
    emits at most `count` rows per key, regardless of skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Return the first row per key. Intended for wide rows with mostly unique keys.

    `top_per_key` sorts each task's entire input, which can be twenty times its size on disk. This function shuffles
    rows unsorted and derives the partition count from the row count. A counting pass detects hot keys, and only their
    rows are sorted map-side. Pass `counts` to skip that pass if they are already available or you know no key is hot.
    """
    counts = counts or count_keys(rows, keys)
    repartitioned = _repartition_by_keys(
        _without_hot_keys(rows, keys, counts), keys, counts.ordinary_rows
    )
    return _add_hot_keys(
        top_per_key(repartitioned, keys, order, 1).drop("position"),
        rows,
        keys,
        order,
        counts,
    )


def split_unique_and_deduplicated(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    counts: KeyCounts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return `first_per_key` in two parts: rows with unique keys that skip the shuffle, and the deduplicated rest.

    Only key hashes are shuffled to find duplicates, and a Bloom filter of the duplicate hashes splits the rows. A
    false positive only sends a row through exact deduplication. If the input is small, or the filter would exclude
    too few rows, all rows go through exact deduplication and the first part is empty.
    """
    counts = counts or count_keys(rows, keys)
    if counts.ordinary_rows >= _MIN_ROWS_PER_TASK:
        non_hot_rows = _without_hot_keys(rows, keys, counts).withColumn(
            "_digest", xxhash64(*keys)
        )
        digests = _repartition_by_keys(
            non_hot_rows.select("_digest"), ["_digest"], counts.ordinary_rows
        )
        numbered = digests.withColumn(
            "position",
            row_number().over(Window.partitionBy("_digest").orderBy("_digest")),
        )
        duplicates = measure(
            numbered.filter(col("position") > 1), keys=count_if(col("position") == 2)
        )
        false_positive_count = round(
            bloom_false_positive_rate(duplicates.figures["keys"]) * counts.ordinary_rows
        )
        candidate_count = (
            duplicates.figures["keys"] + duplicates.row_count + false_positive_count
        )
        if candidate_count <= (1 - _MIN_SHUFFLE_SAVINGS_RATIO) * counts.ordinary_rows:
            bloom_filter = build_bloom_filter(duplicates.rows, ["_digest"])
            unique, candidates = (
                bloom_filter(non_hot_rows, how).drop("_digest")
                for how in ("left_anti", "left_semi")
            )
            deduplicated = first_per_key(
                candidates, keys, order, KeyCounts(candidate_count)
            )
            return unique, _add_hot_keys(deduplicated, rows, keys, order, counts)
    return rows.limit(0), first_per_key(rows, keys, order, counts)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order` values per key. Null keys compare equal; nulls sort lowest."""
    return top_per_key(rows, keys, [desc(name) for name in order], 1).drop("position")


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest `order` values per key."""
    return top_per_key(rows, keys, [asc(name) for name in order], 1).drop("position")


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKETS))


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition rows by key, deriving the number of partitions from `row_count`."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_ROWS_PER_TASK,
    )
    return rows.repartition(
        min(max(math.ceil(row_count / ROWS_PER_TASK), parallelism, 1), _MAX_TASKS),
        *keys,
    )


def _without_hot_keys(
    rows: DataFrame, keys: Sequence[str], counts: KeyCounts
) -> DataFrame:
    return (
        rows.filter(~_bucket(keys).isin(*counts.hot_buckets))
        if counts.hot_buckets
        else rows
    )


def _add_hot_keys(
    first: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    counts: KeyCounts,
) -> DataFrame:
    """Union the first row of each hot key in `rows` with `first`, the deduplicated rows of the other keys."""
    if not counts.hot_buckets:
        return first
    hot_rows = rows.filter(_bucket(keys).isin(*counts.hot_buckets))
    return first.unionByName(top_per_key(hot_rows, keys, order, 1).drop("position"))
