"""Null-safe and skew-aware joins. This is the only module that uses broadcast hints."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tierflow.sources.workspace import MaterializedTable, materialize_as_table, measure

# Maximum size of a broadcast table. Its in-memory hash table is several times larger.
MAX_BROADCAST_BYTES = 10 * 2**20

# A group is hot above this fraction of all rows, so there are always fewer than 100,000 hot groups.
HOT_SHARE = 1 / 100_000

# Groups up to this size are cheap to process in a window, so they are never hot, even in a small dataset.
_SMALL_GROUP_ROWS = 100

# Bloom filter size in 64-bit words (8 MB as a table). Each key sets a few bits within a single word.
_SIEVE_WORDS = 2**19
_BITS_PER_KEY = 2


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join. Key columns come from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def is_small(table: MaterializedTable) -> bool:
    """Return whether a table is small enough to broadcast."""
    return table.byte_count <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return a table's rows with a broadcast hint if it is small enough, otherwise unchanged for a shuffle join."""
    return broadcast(table.rows) if is_small(table) else table.rows


def build_key_filter(
    table: MaterializedTable, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a function that 'left_semi' or 'left_anti' joins rows to a table's keys without shuffling the rows.

    If the table is too large to broadcast, a Bloom filter is broadcast instead. It has no false negatives. False
    positives are bounded by `key_filter_false_positive_rate` and are the same for both join types.
    """
    if is_small(table):
        return lambda rows, how: join_on_keys(rows, broadcast(table.rows), keys, how)
    return build_bloom_filter(table.rows, keys)


def build_bloom_filter(
    table: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Like `build_key_filter`, but always use a Bloom filter, so at most _SIEVE_WORDS rows are broadcast."""
    digest, bitmask = xxhash64(*keys), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    word_index = pmod(shiftright(digest, 6 * _BITS_PER_KEY), lit(_SIEVE_WORDS))
    bitset = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return lambda rows, how: rows.join(broadcast(bitset), might_contain, how)


def key_filter_false_positive_rate(table: MaterializedTable) -> float:
    """Return an upper bound on the expected false positive rate of `build_key_filter`; 1 means it is ineffective."""
    return 0 if is_small(table) else bloom_false_positive_rate(table.row_count)


def bloom_false_positive_rate(key_count: int) -> float:
    """Return an upper bound on the expected false positive rate of `build_bloom_filter` for `key_count` keys."""
    return min(1, _BITS_PER_KEY * key_count / (64 * _SIEVE_WORDS))


def semi_join_on_keys(
    rows: DataFrame, table: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact semi join. Only rows that pass the `build_key_filter` prefilter can be shuffled."""
    candidates = (
        build_key_filter(table, keys)(rows, "left_semi")
        if key_filter_false_positive_rate(table) < 1
        else rows
    )
    return (
        candidates
        if is_small(table)
        else join_on_keys(candidates, table.rows, keys, "left_semi")
    )


def join_lookup(
    rows: DataFrame, table: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Left-join potentially skewed rows to a lookup table with one row per key.

    If the table is too large to broadcast, the rows are materialized and counted per key to detect hot keys.
    """
    if is_small(table):
        return join_on_keys(rows, broadcast(table.rows), keys, "left")
    rows = materialize_as_table(rows)
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return join_group_stats(
        rows, join_on_keys(key_counts, table.rows, keys, "left"), keys, "_rows"
    ).drop("_rows")


def join_group_stats(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join rows to their group's statistics without shuffling a hot group into a single task.

    `groups` has one row per key, with the group's row count in `size`; unmatched rows are dropped.
    A small table is broadcast in full. For a large table only the hot groups are broadcast, so their rows are
    never shuffled and the remaining shuffle join has no hot keys.
    """
    table = measure(groups, members=F.sum(size))
    if is_small(table):
        return join_on_keys(rows, broadcast(table.rows), keys)
    hot_groups = broadcast_if_small(
        measure(
            table.rows.filter(col(size) > max(1, table.figures["members"] * HOT_SHARE))
        )
    )
    non_hot_rows = join_on_keys(rows, hot_groups, keys, "left_anti")
    return join_on_keys(rows, hot_groups, keys).unionByName(
        join_on_keys(non_hot_rows, table.rows, keys)
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_col: str, row_count: int, /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window partitioned by `key`.

    Intended for keys whose cardinality is close to `row_count`, the approximate number of rows. Aggregates for hot
    groups are computed separately and broadcast, and their window partitions are salted with `salt_col`.
    """
    groups = (
        rows.groupBy(key)
        .agg(count("*"), *aggregates.values())
        .toDF(key, "_rows", *aggregates)
    )
    hot_groups = measure(
        groups.filter(col("_rows") > max(_SMALL_GROUP_ROWS, row_count * HOT_SHARE))
    )
    is_hot = isnotnull("_rows")
    window = Window.partitionBy(key, when(is_hot, col(salt_col)))
    agg_cols = {
        name: when(is_hot, col(name)).otherwise(expr.over(window))
        for name, expr in aggregates.items()
    }
    return (
        join_on_keys(rows, broadcast_if_small(hot_groups), [key], "left")
        .withColumns(agg_cols)
        .drop("_rows")
    )
