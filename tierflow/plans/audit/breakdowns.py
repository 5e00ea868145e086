"""Basic business metrics computed from aggregates of the raw export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
)

from tierflow.errors import ConfigurationError
from tierflow.functions.measures import round_money, percent, sum_or_zero, sum_where
from tierflow.functions.names import safe_names
from tierflow.plans.audit.tallies import Aggregator
from tierflow.sources.workspace import materialize

# Maximum cardinality of a crosstab's pivot column. Above this it is not considered categorical and raises an error.
MAX_HEADINGS = 1_000


def revenue_by_status(tally: Aggregator) -> DataFrame:
    """Return order lines, revenue and average amount per non-null status, highest revenue first."""
    return _revenue_by(tally, "status")


def revenue_by_category(tally: Aggregator) -> DataFrame:
    """Return order lines, units, revenue and average amount per non-null category, highest revenue first."""
    return _revenue_by(tally, "category", col("units").alias("qty"))


def revenue_by_state(tally: Aggregator) -> DataFrame:
    """Return order lines and unrounded revenue per shipping state, including null so totals match the export."""
    return tally("ship_state").select("ship_state", "order_lines", "revenue")


def top_states(tally: Aggregator, count: int = 15) -> DataFrame:
    """Return the top `count` states by revenue, breaking ties by state name in ascending order."""
    sort_order = [desc("revenue"), asc_nulls_last("ship_state")]
    top_df = (
        revenue_by_state(tally)
        .withColumn("revenue", round_money("revenue"))
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def crosstab(
    tally: Aggregator, down: str = "fulfilment", across: str = "courier_status"
) -> DataFrame:
    """Return a long-format crosstab, including empty cells, with each cell's percentage of its `down` group."""
    cells_df, headers = _build_cells_and_headers(tally, down, across)
    totals_df = cells_df.groupBy(down).agg(F.sum("row_count").alias("total"))
    grid_df = totals_df.withColumn(across, explode(lit(headers).cast("array<string>")))
    row_count = sum_or_zero("row_count")
    return (
        cells_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(down, across)
        .agg(
            row_count.alias("row_count"),
            percent(row_count, F.max("total")).alias("pct"),
        )
    )


def wide_crosstab(
    tally: Aggregator, down: str = "fulfilment", across: str = "courier_status"
) -> DataFrame:
    """Return the `crosstab` percentages pivoted for a heat map, with one column per `across` value in sort order.

    Columns are named after their values in snake case. Name collisions are resolved by appending the position.
    """
    cells_df, headers = _build_cells_and_headers(tally, down, across)
    pct_columns = [
        percent(
            sum_where(col(across) == header, "row_count"), F.sum("row_count")
        ).alias(f"{name}_pct")
        for header, name in zip(headers, safe_names(headers))
    ]
    return cells_df.groupBy(down).agg(
        F.sum("row_count").alias("row_count"), *pct_columns
    )


def _build_cells_and_headers(
    tally: Aggregator, down: str, across: str
) -> tuple[DataFrame, list[str]]:
    cells_df = materialize(
        tally(down, across)
        .select(down, col(across).cast("string"), "row_count")
        .dropna()
    )
    headers = [
        header
        for (header,) in cells_df.select(across)
        .distinct()
        .orderBy(across)
        .take(MAX_HEADINGS + 1)
    ]
    if len(headers) > MAX_HEADINGS:
        raise ConfigurationError(
            f"{across} has more than {MAX_HEADINGS} values, too many for a cross-tab"
        )
    return cells_df, headers


def _revenue_by(tally: Aggregator, dimension: str, *extra_columns: Column) -> DataFrame:
    avg_amount = (col("revenue") / col("row_count")).alias("avg_amount")
    non_null_df = tally(dimension).filter(isnotnull(dimension))
    return non_null_df.select(
        dimension, "order_lines", *extra_columns, "revenue", avg_amount
    ).orderBy(desc("revenue"), dimension)
