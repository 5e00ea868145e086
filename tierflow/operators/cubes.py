"""Exact distinct counts for every grouping set of a cube."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, sort_array, struct


def grouping_id(grouping_set: Collection[str], dimensions: Sequence[str]) -> int:
    """Return Spark's grouping id: a bitmask of the rolled-up dimensions, with the first as the most significant bit."""
    return sum(
        2**bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping_set
    )


def distinct_count_cube(
    rows: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return `rolled_up` (Spark's grouping id), the dimensions, and the count of distinct non-null `value_col` values.

    A cube with a distinct count shuffles every value once per grouping set. However, values that occur in the same
    set of cells contribute to the same output rows. Each value is therefore shuffled once to find its cell set, and
    only the distinct sets are expanded, weighted by their number of values. A set is never larger than the finest
    grain of the cube, regardless of how many rows contain the value.
    """
    cell_sets = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(sort_array(collect_set(struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.min(value_col).alias("set_id"), count("*").alias("weight"))
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        cell_sets.select("set_id", "weight", inline("cells"))
        .groupingSets(
            [("set_id", *subset) for subset in subsets], "set_id", *dimensions
        )
        .agg(F.grouping_id().alias("rolled_up"), F.max("weight").alias("weight"))
        .groupBy("rolled_up", *dimensions)
        .agg(F.sum("weight").alias(output_col))
    )
