"""Exact co-occurrence counts for item pairs that appear in multiple baskets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierflow.operators.joins import join_group_stats, broadcast_if_small, join_lookup
from tierflow.sources.workspace import MaterializedTable, measure

# Baskets above this size use the more expensive, skew-safe path. This threshold does not affect results.
BULK_BASKET_ITEMS = 100


def find_frequent_pairs(
    items: DataFrame, bulk_items: int = BULK_BASKET_ITEMS
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least two `baskets`.

    `items` holds distinct, non-null (`basket`, `item`) rows. It is scanned several times, so it should be
    a stored table or a checkpoint. A regular basket yields fewer than `bulk_items` candidates per row, which
    are aggregated map-side before the shuffle.

    Bulk baskets are not fully expanded. Each item is first removed from its anchor, the largest bulk basket that
    contains it. A repeated pair is still found in the smaller of its baskets, and its count can miss only one basket:
    the smaller of its two anchors. One lookup per candidate corrects for this. The largest bulk basket therefore
    yields no candidates, and the second largest yields only pairs that belong in the result.
    """
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    bulk_sizes = measure(sizes.filter(col("size") > bulk_items))
    if not bulk_sizes.row_count:
        return _count_pairs(_join_item_pairs(items, items, ["basket"])).filter(
            col("baskets") >= 2
        )

    regular = items.join(broadcast_if_small(bulk_sizes), "basket", "left_anti")
    bulk = measure(join_group_stats(items, bulk_sizes.rows, ["basket"], "size"))
    anchors = measure(
        bulk.rows.groupBy("item").agg(F.max(struct("size", "basket")).alias("anchor"))
    )
    anchor_rows = anchors.rows.select("item", "anchor.basket")
    non_anchor_rows = bulk.rows.drop("size").join(
        anchor_rows, ["basket", "item"], "left_anti"
    )

    candidates = _join_item_pairs(regular, regular, ["basket"]).unionByName(
        _generate_pairs_by_block(non_anchor_rows, bulk_items)
    )
    return _add_anchor_pair_counts(_count_pairs(candidates), anchors, bulk).filter(
        col("baskets") >= 2
    )


def _join_item_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    joined = left.withColumnRenamed("item", "item_a").join(
        right.withColumnRenamed("item", "item_b"), on
    )
    return joined.filter(col("item_a") < col("item_b")).select("item_a", "item_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _generate_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs with a self-join salted by block, which spreads a large basket across many tasks."""
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    with_size = join_group_stats(items, sizes, ["basket"], "size")
    n_blocks = ceil(col("size") / block_size)
    replicated = with_size.select(
        "basket", "item", explode(sequence(lit(0), n_blocks - 1)).alias("block")
    )
    salted = with_size.select(
        "basket", "item", pmod(xxhash64("item"), n_blocks).alias("block")
    )
    return _join_item_pairs(replicated, salted.hint("merge"), ["basket", "block"])


def _add_anchor_pair_counts(
    counts: DataFrame, anchors: MaterializedTable, bulk: MaterializedTable
) -> DataFrame:
    """Add 1 to a pair's count if its smaller anchor contains the other item. Popular items skew the join keys."""
    for side in ("a", "b"):
        counts = join_lookup(
            counts,
            replace(anchors, rows=anchors.rows.toDF(f"item_{side}", side)),
            [f"item_{side}"],
        )
    is_a_smaller = col("a") < col("b")
    lookup_keys = {
        "basket": when(is_a_smaller, col("a.basket")).otherwise(col("b.basket")),
        "item": when(is_a_smaller, col("item_b")).otherwise(col("item_a")),
    }
    joined = join_lookup(counts.withColumns(lookup_keys), bulk, ["basket", "item"])
    basket_count = col("baskets") + col("size").isNotNull().cast("int")
    return joined.select("item_a", "item_b", basket_count.alias("baskets"))
