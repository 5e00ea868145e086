"""Grouped counts and sums used to build the audit's breakdowns and distributions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tierflow.functions.measures import money_sum, order_lines, sum_or_zero
from tierflow.operators.cubes import grouping_id
from tierflow.sources.workspace import materialize

# Groups by the given columns and returns row_count, order_lines, units and revenue for each group.
# Null keys form their own group, rows are not deduplicated, and a null quantity or amount counts as 0.
Aggregator = Callable[..., DataFrame]


def build_lazy_aggregator(export_df: DataFrame) -> Aggregator:
    """Return an aggregator that scans the export for each grouping, reading only the columns the caller needs."""
    return lambda *columns: export_df.groupBy(*columns).agg(*_metric_columns())


def build_precomputed_aggregator(
    export_df: DataFrame, groupings: Sequence[Sequence[str]]
) -> Aggregator:
    """Precompute the given grouping sets in a single scan and return an aggregator that supports only those sets."""
    dimensions = list(
        dict.fromkeys(name for grouping in groupings for name in grouping)
    )
    aggregates_df = materialize(
        export_df.groupingSets(groupings, *dimensions).agg(
            F.grouping_id().alias("_level"), *_metric_columns()
        )
    )

    def get_aggregates(*columns: str) -> DataFrame:
        if set(columns) not in map(set, groupings):
            raise ValueError(f"{columns} is not among the groupings {groupings}")
        unused_dimensions = [name for name in dimensions if name not in columns]
        return aggregates_df.filter(
            col("_level") == grouping_id(columns, dimensions)
        ).drop("_level", *unused_dimensions)

    return get_aggregates


def _metric_columns() -> list[Column]:
    revenue = zeroifnull(money_sum("amount")).alias("revenue")
    return [
        count("*").alias("row_count"),
        order_lines(),
        sum_or_zero("qty").alias("units"),
        revenue,
    ]
