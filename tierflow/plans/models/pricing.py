"""Estimate order line amounts so that missing values can be imputed instead of set to zero.

The model is a lookup table of exact median unit prices at several levels; the most specific level with enough
lines is used. Medians are robust to mispriced lines and minimize the absolute error.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regexp_replace,
    try_divide,
)

from tierflow.functions.orders import normalize_text
from tierflow.functions.parsing import empty_to_null, parse_date
from tierflow.operators.joins import join_group_stats, join_lookup
from tierflow.operators.running import exact_quantiles
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import publish
from tierflow.sources.workspace import materialize, measure

log = logging.getLogger(__name__)

# Minimum line count required to use a price at each level, ordered from most to least specific.
MIN_LINES = {"sku": 5, "style": 1, "listing": 1, "category": 1}
OVERALL_LEVEL = "overall"

_PRODUCT_COLUMNS = ("sku", "asin", "category")

# Default unit price when there is no training data.
_FALLBACK_PRICE = 1.0


def fit_price_model(history: DataFrame) -> DataFrame:
    """Build the price table (`level`, `key`, `unit_price`, `lines`). Expects positive quantities and amounts."""
    level_keys = {**_level_keys(), OVERALL_LEVEL: lit("")}
    keyed_prices = history.select(
        try_divide("amount", "qty").alias("price"),
        *[key.alias(level) for level, key in level_keys.items()],
    )
    prices = keyed_prices.unpivot("price", list(level_keys), "level", "key").filter(
        isnotnull("key")
    )
    medians = exact_quantiles(prices, ["level", "key"], "price", {"unit_price": 0.5})
    return medians.select(
        "level", "key", "unit_price", col("value_count").alias("lines")
    )


def with_estimates(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `estimated_amount` and a `baseline_amount` based on category-level prices only.

    Prices are looked up once per distinct product, so the lines need only one join. That join handles skew,
    so a best-selling product does not end up in a single task.
    """
    products = lines.groupBy(*_PRODUCT_COLUMNS).agg(count("*").alias("_lines"))
    priced_lines = join_group_stats(
        lines, _with_prices(products, prices), _PRODUCT_COLUMNS, "_lines"
    )
    return priced_lines.select(
        *lines.columns,
        (col("qty") * col("_price")).alias("estimated_amount"),
        (col("qty") * col("_baseline_price")).alias("baseline_amount"),
    )


def estimate_amounts(
    export: DataFrame, train_before: date, model_path: str
) -> DataFrame:
    """Train on priced lines before `train_before`, save the price table and estimate amounts for the rest.

    Only lines with a positive quantity are used. Logs the mean absolute error of the model and of the
    category-level baseline on held-out lines with a known amount.
    """
    input_cols = ("index", "date", "sku", "asin", "category", "qty", "amount")
    # Rows with the same `index` are exact duplicates, so deduplication does not need to read the other columns.
    records = export.filter(col("qty") > 0).select(*input_cols).distinct()
    is_history = (
        (col("amount") > 0) & (parse_date(col("date")) < train_before)
    ).eqNullSafe(True)
    records = materialize(records.select(*input_cols, is_history.alias("is_history")))
    prices = publish(
        fit_price_model(records.filter("is_history")),
        model_path,
        Layout(["level"], labelled=False),
    )

    estimates = with_estimates(records.filter(~col("is_history")), prices)
    evaluation_set = estimates.filter(col("amount") > 0)
    mae_exprs = [
        avg(F.abs(col(name) - col("amount")))
        for name in ("estimated_amount", "baseline_amount")
    ]
    log.info(
        "mean absolute error: model %s, baseline %s",
        *evaluation_set.agg(*mae_exprs).first(),
    )
    return estimates.select("index", "amount", "estimated_amount")


def _with_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `_price` (most specific match) and `_baseline_price` (category). Both fall back to the overall price."""
    joined = products
    for level, key in _level_keys().items():
        level_prices = prices.filter(
            (col("level") == level) & (col("lines") >= MIN_LINES[level])
        )
        level_prices = level_prices.select(
            col("key").alias(f"_{level}"), col("unit_price").alias(f"_{level}_price")
        )
        joined = join_lookup(
            joined.withColumn(f"_{level}", key), measure(level_prices), [f"_{level}"]
        )
    fallbacks = [
        prices.filter(col("level") == OVERALL_LEVEL).agg(F.max("unit_price")).scalar(),
        lit(_FALLBACK_PRICE),
    ]
    return joined.select(
        *products.columns,
        coalesce(*[f"_{level}_price" for level in MIN_LINES], *fallbacks).alias(
            "_price"
        ),
        coalesce("_category_price", *fallbacks).alias("_baseline_price"),
    )


def _level_keys() -> dict[str, Column]:
    """Return the lookup key expression for each price level.

    A SKU consists of a style and a size, such as 'V000110-XL'; all sizes of a style usually have the same price.
    """
    return {
        "sku": empty_to_null(normalize_text("sku")),
        "style": empty_to_null(regexp_replace(normalize_text("sku"), "-[^-]*$", "")),
        "listing": empty_to_null(normalize_text("asin")),
        "category": col("category"),
    }
