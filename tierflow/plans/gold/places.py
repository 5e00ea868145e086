"""Sales by shipping destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tierflow.functions.measures import money_sum, total_revenue, unique_orders
from tierflow.functions.orders import normalize_text
from tierflow.functions.parsing import empty_to_null


def sales_by_state(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by city, state and overall. `level` distinguishes subtotals from null locations."""
    level = when(grouping("ship_city") == 0, "city").otherwise("state").alias("level")
    locations_df = lines.groupingSets(
        [("ship_state", "ship_city"), ("ship_state",)], "ship_state", "ship_city"
    ).agg(level, total_revenue(), unique_orders())
    # Unlike a third grouping set, a global aggregate returns a row even for empty input.
    total_df = lines.agg(lit("total").alias("level"), total_revenue(), unique_orders())
    rollup_df = locations_df.unionByName(total_df, allowMissingColumns=True)
    return rollup_df.select(
        "level", "ship_state", "ship_city", "total_revenue", "unique_orders"
    )


def merge_spellings(lines: DataFrame) -> DataFrame:
    """Aggregate sales by trimmed, case-normalized location, labelling each city with its most frequent spelling."""
    state_key = empty_to_null(normalize_text("ship_state")).alias("state_key")
    city_key = empty_to_null(normalize_text("ship_city")).alias("city_key")
    amount_sum = money_sum("amount").alias("amount")
    spellings_df = lines.groupBy("ship_state", "ship_city").agg(
        count("*").alias("lines"), amount_sum
    )
    city_spellings_df = spellings_df.groupBy(state_key, city_key, "ship_city").agg(
        count("*").alias("spellings"), F.sum("lines").alias("lines"), amount_sum
    )
    canonical_name = min_by("ship_city", struct(-col("lines"), "ship_city"))
    return city_spellings_df.groupBy("state_key", "city_key").agg(
        when(isnotnull("city_key"), canonical_name).alias("city_name"),
        F.sum("spellings").alias("spellings"),
        F.sum("lines").alias("line_count"),
        total_revenue(),
    )
