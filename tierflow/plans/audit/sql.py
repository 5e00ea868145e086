"""DuckDB SQL equivalents of the audit queries."""

from tierflow.plans.sql import round_money, parse_date
from tierflow.schema import EXPORT_COLUMNS

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position,
           replace(replace(lower(typeof(min("{name}"))), 'varchar', 'string'), 'integer', 'int') AS data_type,
           count("{name}") AS non_null_count, count(*) - count("{name}") AS null_count,
           count(DISTINCT "{name}") AS unique_count
    FROM order_report""" for position, name in enumerate(EXPORT_COLUMNS, start=1))

MISSING_VALUES = f"""
SELECT column_name, null_count AS missing_count, 100 * null_count / (null_count + non_null_count) AS missing_pct
FROM ({COLUMN_PROFILE}) WHERE null_count > 0
"""

MISSING_BY_FULFILMENT = " UNION ALL ".join(
    f"""
    SELECT fulfilment, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ("{name}" IS NULL) AS missing_count, 100 * missing_count / row_count AS missing_pct
    FROM order_report GROUP BY fulfilment"""
    for name in EXPORT_COLUMNS
    if name != "fulfilment"
)

MISSING_AMOUNTS_BY_STATUS = """
SELECT status, count(*) AS missing_rows FROM order_report WHERE amount IS NULL GROUP BY status
"""


def _duplicate_count_sql(key: str) -> str:
    return f"(SELECT count(*) FROM order_report) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM order_report))"


DUPLICATE_COUNTS = f"""
SELECT 'full_row' AS check_name, {_duplicate_count_sql("*")} AS duplicate_count
UNION ALL SELECT 'order_sku', {_duplicate_count_sql("order_id, sku")}
UNION ALL SELECT 'order_asin', {_duplicate_count_sql("order_id, asin")}
UNION ALL SELECT 'order_sku_date', {_duplicate_count_sql("order_id, sku, date")}
"""

DUPLICATE_ROWS = """
SELECT "index", order_id, sku, asin, date, status, courier_status, qty, amount,
       count(*) OVER (PARTITION BY order_id, sku) AS key_rows
FROM order_report QUALIFY key_rows > 1
"""

DISTINCT_DATES = f"SELECT date, {parse_date('date')} AS day, count(*) AS row_count FROM order_report GROUP BY date"

DATE_COVERAGE = f"""
SELECT min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS distinct_days,
       last_date - first_date + 1 - distinct_days AS missing_days, count(DISTINCT date) AS distinct_texts,
       count(*) - count(day) AS failed_rows, count(*) - count(date) AS null_rows
FROM (SELECT date, {parse_date("date")} AS day FROM order_report)
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM (SELECT {name}::DOUBLE AS value FROM order_report)"""
    for name in ("qty", "amount")
)

VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count
    FROM order_report WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("status", "category", "size")
)

AMOUNT_HISTOGRAM = """
WITH amounts AS (
    SELECT amount, if(min(amount) OVER () = max(amount) OVER (), 0.5, 0) AS margin,
           min(amount) OVER () - margin AS low, (max(amount) OVER () + margin - low) / 40 AS width
    FROM order_report WHERE amount IS NOT NULL),
bins AS (SELECT unnest(range(40))::INTEGER AS bin, * FROM (SELECT DISTINCT low, width FROM amounts))
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
       (SELECT count(*) FROM amounts WHERE least(floor((amount - low) / width), 39) = bin) AS row_count
FROM bins
"""

_REVENUE_METRICS = (
    "sum(coalesce(amount, 0)) AS revenue, avg(coalesce(amount, 0)) AS avg_amount"
)

REVENUE_BY_STATUS = f"""
SELECT status, count(order_id) AS order_lines, {_REVENUE_METRICS} FROM order_report WHERE status IS NOT NULL GROUP BY status
"""

REVENUE_BY_CATEGORY = f"""
SELECT category, count(order_id) AS order_lines, sum(coalesce(qty, 0))::BIGINT AS qty, {_REVENUE_METRICS}
FROM order_report WHERE category IS NOT NULL GROUP BY category
"""

TOP_STATES = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, ship_state NULLS LAST))::INTEGER AS position, *
FROM (SELECT ship_state, count(order_id) AS order_lines, {round_money("coalesce(sum(amount), 0)")} AS revenue
      FROM order_report GROUP BY ship_state)
QUALIFY position <= 15
"""

_CROSSTAB_ROWS = (
    "(FROM order_report WHERE fulfilment IS NOT NULL AND courier_status IS NOT NULL)"
)

COURIER_CROSSTAB = f"""
WITH taken AS {_CROSSTAB_ROWS},
grid AS (
    SELECT fulfilment, unnest((SELECT list(DISTINCT courier_status) FROM taken)) AS courier_status
    FROM (SELECT DISTINCT fulfilment FROM taken))
SELECT fulfilment, courier_status, count("index") AS row_count,
       100 * row_count / sum(row_count) OVER (PARTITION BY fulfilment) AS pct
FROM grid LEFT JOIN taken USING (fulfilment, courier_status) GROUP BY fulfilment, courier_status
"""

AUDIT_SUMMARY = f"""
WITH profile AS ({COLUMN_PROFILE})
SELECT count(*) AS row_count, (SELECT count(*) FROM profile)::INTEGER AS column_count,
       (SELECT sum(null_count) FROM profile)::BIGINT AS null_cells,
       (SELECT count(*) FROM profile WHERE null_count > 0)::INTEGER AS columns_with_nulls,
       {_duplicate_count_sql("order_id, sku")} AS duplicate_keys,
       min(day) AS first_date, max(day) AS last_date, count(*) - count(day) AS bad_dates,
       count(*) - count(amount) AS missing_amounts, {round_money("coalesce(sum(amount), 0)")} AS revenue
FROM (SELECT amount, {parse_date("date")} AS day FROM order_report)
"""
