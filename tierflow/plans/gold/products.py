"""Product rankings, market basket analysis and SKU entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    struct,
)

from tierflow.functions.measures import round_money, percent, rounded_sum, sum_or_zero
from tierflow.functions.orders import is_cancelled
from tierflow.functions.parsing import is_blank
from tierflow.operators.baskets import find_frequent_pairs
from tierflow.operators.components import connected_components
from tierflow.operators.dedup import top_per_key
from tierflow.operators.joins import join_group_stats
from tierflow.operators.running import running_totals
from tierflow.sources.workspace import materialize


def top_skus_per_category(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` SKUs per category by revenue net of cancellations, breaking ties by ascending SKU."""
    top_skus_df = top_per_key(
        _net_sales(lines, "category", "sku"), ["category"], _revenue_sort_order(), count
    )
    return top_skus_df.select("category", "position", "sku", "net_revenue", "net_qty")


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank all SKUs by revenue net of cancellations and compute the cumulative revenue share."""
    sku_revenue_df = _net_sales(lines, "sku").select(
        "sku", "net_revenue", lit(1).alias("products")
    )
    return running_totals(
        sku_revenue_df, _revenue_sort_order(), ["products", "net_revenue"]
    ).select(
        "sku",
        "net_revenue",
        col("running_products").alias("position"),
        percent(
            round_money("running_net_revenue"), round_money("total_net_revenue")
        ).alias("cumulative_pct"),
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders. A `lift` above 1 means more often than by chance.

    SKUs with a single order cannot meet the minimum support and are pruned before pairing. Each remaining item
    includes its order count, which avoids joining the counts onto the pairs.
    """
    order_skus_df = materialize(lines.select("order_id", "sku").dropna().distinct())
    total_orders = order_skus_df.agg(count_distinct("order_id").cast("double")).scalar()
    frequent_skus_df = (
        order_skus_df.groupBy("sku")
        .agg(F.count("*").alias("orders"))
        .filter(col("orders") > 1)
    )
    items_df = join_group_stats(
        order_skus_df, frequent_skus_df, ["sku"], "orders"
    ).select(col("order_id").alias("basket"), struct("sku", "orders").alias("item"))
    item_a, item_b = col("item_a"), col("item_b")
    return find_frequent_pairs(materialize(items_df)).select(
        item_a["sku"].alias("sku_a"),
        item_b["sku"].alias("sku_b"),
        col("baskets").alias("pair_orders"),
        item_a["orders"].alias("orders_a"),
        item_b["orders"].alias("orders_b"),
        (
            col("baskets")
            * total_orders
            / (item_a["orders"].cast("double") * item_b["orders"])
        ).alias("lift"),
    )


def identity_groups(lines: DataFrame) -> DataFrame:
    """Group SKUs that are transitively linked by shared ASINs, identifying each group by its smallest SKU."""
    listings_df = materialize(
        lines.filter(~is_blank(col("sku")))
        .groupBy("sku", "asin")
        .agg(F.count("*").alias("lines"))
    )
    # Linking each SKU to its ASIN's smallest SKU yields the same connected components as linking every pair.
    shared_asins_df = (
        listings_df.filter(~is_blank(col("asin")))
        .groupBy("asin")
        .agg(F.min("sku").alias("first_sku"), F.count("*").alias("skus"))
        .filter(col("skus") > 1)
    )
    edges_df = join_group_stats(listings_df, shared_asins_df, ["asin"], "skus").select(
        "sku", "first_sku"
    )
    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "sku"
    )

    members_df = materialize(
        listings_df.unionByName(components_df, allowMissingColumns=True)
        .groupBy("sku")
        .agg(
            coalesce(F.max("component"), "sku").alias("component"),
            F.sum("lines").alias("lines"),
        )
    )
    group_stats_df = members_df.groupBy("component").agg(
        F.min("sku").alias("group_sku"),
        F.count("*").alias("group_size"),
        F.sum("lines").alias("group_lines"),
    )
    return join_group_stats(
        members_df, group_stats_df, ["component"], "group_size"
    ).drop("component", "lines")


def _net_sales(lines: DataFrame, *dimensions: str) -> DataFrame:
    non_cancelled_df = lines.filter(isnotnull("sku") & ~is_cancelled())
    return non_cancelled_df.groupBy(*dimensions).agg(
        rounded_sum("amount").alias("net_revenue"), sum_or_zero("qty").alias("net_qty")
    )


def _revenue_sort_order() -> list[Column]:
    return [desc("net_revenue"), asc("sku")]
