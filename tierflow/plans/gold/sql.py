"""DuckDB SQL equivalents of the Gold queries."""

from tierflow.plans.landing.sql import RAW_RECORDS
from tierflow.plans.sql import (
    IS_CANCELLED,
    NEWEST_FIRST,
    HAS_PROMOTION,
    SALES_METRICS,
    IS_SHIPPED,
    STATUS_CLASS,
    TOTAL_QTY,
    TOTAL_REVENUE,
    UNIQUE_ORDERS,
    is_blank,
    cleaned_subquery,
    latest,
    merged_subquery,
    round_money,
    stored_subquery,
    to_utc,
)


def _revenue_where(condition: str) -> str:
    return round_money(f"coalesce(sum(amount) FILTER ({condition}), 0)")


DAILY_REVENUE = f"SELECT date, {SALES_METRICS} FROM silver_lines GROUP BY date"

CATEGORY_REVENUE = (
    f"SELECT category, {SALES_METRICS} FROM silver_lines GROUP BY category"
)

STATUS_FULFILLMENT = f"SELECT status, fulfilment, {UNIQUE_ORDERS}, {TOTAL_REVENUE} FROM silver_lines GROUP BY ALL"

_CONTROL_METRICS = f"""
    count(*) AS row_count, {round_money("coalesce(sum(total_revenue), 0)")} AS revenue_sum,
    coalesce(sum(unique_orders), 0)::BIGINT AS orders_sum"""

CONTROL_TOTALS = f"""
SELECT 'daily_revenue' AS table_name, {_CONTROL_METRICS} FROM ({DAILY_REVENUE})
UNION ALL SELECT 'category_revenue', {_CONTROL_METRICS} FROM ({CATEGORY_REVENUE})
UNION ALL SELECT 'status_fulfillment', {_CONTROL_METRICS} FROM ({STATUS_FULFILLMENT})
"""

TABLES_FROM_LANDED_FILES = f"""
WITH bronze AS ({RAW_RECORDS}),
silver AS {cleaned_subquery(latest("bronze", '"index" DESC NULLS LAST, source_file DESC'))}
SELECT 'daily_revenue' AS table_name, date, NULL AS category, NULL AS status, NULL AS fulfilment, {SALES_METRICS}
FROM silver GROUP BY date
UNION ALL SELECT 'category_revenue', NULL, category, NULL, NULL, {SALES_METRICS} FROM silver GROUP BY category
UNION ALL SELECT 'status_fulfillment', NULL, NULL, status, fulfilment, {TOTAL_REVENUE}, NULL, {UNIQUE_ORDERS}, NULL
FROM silver GROUP BY status, fulfilment
"""

REFRESHED_DAILY_REVENUE = f"""
WITH rivals AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY {NEWEST_FIRST}, is_update) = 1 AS is_kept
    FROM (SELECT *, false AS is_update FROM silver_lines UNION ALL SELECT *, true FROM silver_updates)),
days AS (SELECT date, {SALES_METRICS} FROM rivals WHERE is_kept GROUP BY date)
SELECT *, EXISTS (FROM rivals WHERE is_kept = is_update AND date IS NOT DISTINCT FROM days.date) AS refreshed
FROM days
"""

SALES_BY_CATEGORY = f"""
SELECT category, size, count(*) AS line_count, {TOTAL_REVENUE}, {TOTAL_QTY}, avg(amount) AS avg_amount
FROM silver_lines GROUP BY category, size
"""

SALES_BY_STATE = f"""
SELECT 'city' AS level, ship_state, ship_city, {TOTAL_REVENUE}, {UNIQUE_ORDERS}
FROM silver_lines GROUP BY ship_state, ship_city
UNION ALL SELECT 'state', ship_state, NULL, {TOTAL_REVENUE}, {UNIQUE_ORDERS} FROM silver_lines GROUP BY ship_state
UNION ALL SELECT 'total', NULL, NULL, {TOTAL_REVENUE}, {UNIQUE_ORDERS} FROM silver_lines
"""

FULFILMENT_RATES = f"""
SELECT fulfilment, courier_status, count(*) AS line_count,
       count(*) FILTER ({IS_SHIPPED}) / count(*) AS shipped_rate,
       count(*) FILTER (NOT {IS_SHIPPED} AND NOT {IS_CANCELLED}) / count(*) AS unshipped_rate,
       count(*) FILTER ({IS_CANCELLED}) / count(*) AS cancelled_rate
FROM silver_lines GROUP BY fulfilment, courier_status
"""

B2B_SUMMARY = f"""
SELECT *, 100 * total_revenue / nullif({round_money("sum(total_revenue) OVER ()")}, 0) AS revenue_pct
FROM (SELECT CASE b2b WHEN true THEN 'B2B' WHEN false THEN 'B2C' ELSE 'Unknown' END AS segment,
             count(*) AS line_count, {TOTAL_REVENUE}, {TOTAL_QTY}, {UNIQUE_ORDERS}
      FROM silver_lines GROUP BY b2b)
"""

NET_REVENUE = f"""
SELECT date, {round_money("sum(amount)")} AS gross_revenue, {_revenue_where(IS_CANCELLED)} AS cancelled_revenue,
       {_revenue_where("NOT " + IS_CANCELLED)} AS net_revenue, {_revenue_where(IS_SHIPPED)} AS shipped_revenue,
       coalesce(sum(qty) FILTER (NOT {IS_CANCELLED}), 0)::BIGINT AS net_qty,
       count(DISTINCT order_id) FILTER (NOT {IS_CANCELLED}) AS net_orders
FROM silver_lines GROUP BY date
"""

ORDER_TOTALS = f"""
SELECT order_id, min(date) AS order_date, count(*) AS line_count, {TOTAL_QTY},
       {round_money("sum(amount)")} AS gross_amount, {_revenue_where("NOT " + IS_CANCELLED)} AS net_amount,
       CASE WHEN bool_and({IS_CANCELLED}) THEN 'full' WHEN bool_or({IS_CANCELLED}) THEN 'partial' ELSE 'none' END
           AS cancellation
FROM silver_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""

PROMOTION_SUMMARY = f"""
SELECT category, {HAS_PROMOTION} AS has_promotion, count(*) AS line_count,
       count(*) FILTER ({IS_CANCELLED}) / count(*) AS cancelled_rate,
       {_revenue_where("NOT " + IS_CANCELLED)} AS net_revenue, avg(amount) FILTER (NOT {IS_CANCELLED}) AS avg_amount
FROM silver_lines GROUP BY category, has_promotion
"""

PROMOTION_CODE_REVENUE = f"""
WITH uses AS (
    SELECT DISTINCT "index", order_id, amount, trim(unnest(string_split(promotion_ids, ',')), ' ') AS promotion_code
    FROM silver_lines),
counted AS (SELECT *, count(*) OVER (PARTITION BY "index") AS codes FROM uses WHERE promotion_code <> '')
SELECT promotion_code, count(*) AS line_count, {UNIQUE_ORDERS}, {TOTAL_REVENUE},
       sum(amount / codes) AS shared_revenue
FROM counted GROUP BY promotion_code
"""

DASHBOARD_CUBE = f"""
SELECT grouping(category, normalized_status, fulfilment, ship_state)::INTEGER AS rolled_up,
       category, normalized_status, fulfilment, ship_state, {TOTAL_REVENUE}, {TOTAL_QTY}, {UNIQUE_ORDERS}
FROM (SELECT *, {STATUS_CLASS} AS normalized_status FROM silver_lines)
GROUP BY CUBE (category, normalized_status, fulfilment, ship_state) HAVING count(*) > 0
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT category, date_trunc('month', date) AS start, {TOTAL_REVENUE}
    FROM silver_lines WHERE date IS NOT NULL GROUP BY ALL)
SELECT m.category, year(m.start)::INTEGER AS order_year, month(m.start)::INTEGER AS order_month, m.total_revenue,
       100 * m.total_revenue / nullif({round_money("sum(m.total_revenue) OVER (PARTITION BY m.start)")}, 0) AS month_pct,
       p.total_revenue AS previous_revenue,
       CASE WHEN p.total_revenue > 0 THEN 100 * (m.total_revenue - p.total_revenue) / p.total_revenue END
           AS growth_pct
FROM months AS m
LEFT JOIN months AS p ON p.category IS NOT DISTINCT FROM m.category AND p.start + INTERVAL 1 MONTH = m.start
"""

# CTEs: the lines with a non-null date, and a date spine covering their full date range for every category.
CATEGORY_CALENDAR = """
dated AS (SELECT category, date, order_id, amount FROM silver_lines WHERE date IS NOT NULL),
calendar AS (
    SELECT category, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM dated))::DATE AS date
    FROM (SELECT DISTINCT category FROM dated))"""

ROLLING_REVENUE = f"""
WITH {CATEGORY_CALENDAR}
SELECT c.category, c.date, {_revenue_where("d.date = c.date")} AS day_revenue,
       {_revenue_where("true")} AS revenue_7d, count(DISTINCT order_id) AS orders_7d
FROM calendar AS c
LEFT JOIN dated AS d ON d.category IS NOT DISTINCT FROM c.category AND d.date BETWEEN c.date - 6 AND c.date
GROUP BY c.category, c.date
"""

NORMALIZED_SPELLINGS = f"""
WITH keyed AS (
    SELECT *, nullif(lower(trim(ship_state, ' ')), '') AS state_key,
           nullif(lower(trim(ship_city, ' ')), '') AS city_key
    FROM silver_lines),
counted AS (SELECT *, count(*) OVER (PARTITION BY state_key, ship_city) AS uses FROM keyed)
SELECT state_key, city_key, if(city_key IS NULL, NULL, first(ship_city ORDER BY uses DESC, ship_city)) AS city_name,
       count(DISTINCT (ship_state, ship_city)) AS spellings, count(*) AS line_count, {TOTAL_REVENUE}
FROM counted GROUP BY state_key, city_key
"""

_SOLD_LINES = f"silver_lines WHERE sku IS NOT NULL AND NOT {IS_CANCELLED}"

TOP_SKUS = f"""
WITH products AS (
    SELECT category, sku, {round_money("sum(amount)")} AS net_revenue, coalesce(sum(qty), 0)::BIGINT AS net_qty
    FROM {_SOLD_LINES} GROUP BY category, sku)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, sku))::INTEGER AS position,
       sku, net_revenue, net_qty
FROM products QUALIFY position <= 10
"""

REVENUE_CONCENTRATION = f"""
WITH products AS (SELECT sku, {round_money("sum(amount)")} AS net_revenue FROM {_SOLD_LINES} GROUP BY sku)
SELECT *, row_number() OVER best_first AS position,
       100 * sum(net_revenue) OVER best_first / nullif({round_money("sum(net_revenue) OVER ()")}, 0) AS cumulative_pct
FROM products WINDOW best_first AS (ORDER BY net_revenue DESC, sku)
"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS sku_orders
    FROM (SELECT DISTINCT order_id, sku FROM silver_lines WHERE order_id IS NOT NULL AND sku IS NOT NULL))
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.sku_orders AS orders_a, b.sku_orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.sku_orders * b.sku_orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.sku_orders, b.sku_orders HAVING count(*) >= 2
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE
products AS (SELECT sku, count(*) AS lines FROM silver_lines WHERE NOT {is_blank("sku")} GROUP BY sku),
listings AS (SELECT DISTINCT sku, asin FROM silver_lines WHERE NOT {is_blank("sku")} AND NOT {is_blank("asin")}),
reachable(sku, other) AS (
    SELECT sku, sku FROM products
    UNION
    SELECT r.sku, b.sku FROM reachable AS r JOIN listings AS a ON a.sku = r.other JOIN listings AS b USING (asin)),
labelled AS (SELECT sku, min(other) AS group_sku FROM reachable GROUP BY sku)
SELECT sku, group_sku, count(*) OVER same_group AS group_size, (sum(lines) OVER same_group)::BIGINT AS group_lines
FROM labelled JOIN products USING (sku) WINDOW same_group AS (PARTITION BY group_sku)
"""

MEAN_AND_MEDIAN = """
SELECT category, count(*) AS line_count, avg(amount) AS mean_amount, median(amount) AS median_amount
FROM silver_lines GROUP BY category
"""

MISPRICED_LINES = """
SELECT "index", order_id, sku, amount / qty AS unit_price,
       median(amount / qty) OVER (PARTITION BY sku) AS median_price
FROM silver_lines WHERE sku IS NOT NULL AND qty > 0 AND amount > 0
QUALIFY round(unit_price / median_price, 6) NOT BETWEEN 0.5 AND 2
"""

CLIPPED_MEAN = """
WITH RECURSIVE remaining(step, category, amount) AS (
    SELECT 0, category, amount FROM silver_lines WHERE amount > 0
    UNION ALL
    SELECT step + 1, category, amount
    FROM (SELECT *, abs(amount - avg(amount) OVER own) > 3 * stddev_pop(amount) OVER own + 0.000001 AS is_outlier
          FROM remaining WINDOW own AS (PARTITION BY category))
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY category) AND NOT is_outlier)
SELECT category, max(count(*)) OVER (PARTITION BY category) AS line_count, count(*) AS kept_lines, step AS rounds,
       avg(amount) AS clipped_mean, min(amount) AS min_kept, max(amount) AS max_kept
FROM remaining GROUP BY category, step QUALIFY step = max(step) OVER (PARTITION BY category)
"""


def _override_silver_lines(source: str, query: str) -> str:
    """Return a subquery that runs `query` against `source` instead of silver_lines."""
    return f"(WITH given AS (FROM {source}) FROM (WITH silver_lines AS (FROM given) {query}))"


_OPEN_TOTALS = f"""{CONTROL_TOTALS}
UNION ALL SELECT 'silver', count(*), {_revenue_where("true")}, count(DISTINCT order_id) FROM silver_lines"""

OPEN_TABLE_TOTALS = f"""
SELECT 1 AS run_no, * FROM {_override_silver_lines(stored_subquery("silver_lines"), _OPEN_TOTALS)}
UNION ALL SELECT 2, * FROM {_override_silver_lines(merged_subquery(), _OPEN_TOTALS)}
"""

_REBUILT = cleaned_subquery(latest("bronze_lines"))

REPORTS_ON_REBUILT_SILVER = f"""
SELECT report, date, category, * EXCLUDE (report, date, category)
FROM (SELECT 'gold_net_revenue' AS report, * FROM {_override_silver_lines(_REBUILT, NET_REVENUE)}
      UNION ALL BY NAME SELECT 'amount_center' AS report, * FROM {_override_silver_lines(_REBUILT, MEAN_AND_MEDIAN)})
"""

WITHDRAWN_LINES = f"""
WITH withdrawn AS (SELECT source_file FROM bronze_lines WHERE {to_utc("ingest_timestamp")}::DATE = DATE '2024-01-27'),
remaining AS (FROM bronze_lines WHERE source_file NOT IN (FROM withdrawn))
SELECT a.order_id, a.sku, if(b."index" IS NULL, 'removed', 'reverted') AS action,
       a.source_file AS old_source_file, a.status AS old_status, a.amount AS old_amount, a.date AS old_date,
       b."index" AS new_index, b.source_file AS new_source_file, b.status AS new_status, b.amount AS new_amount,
       b.date AS new_date
FROM {_REBUILT} AS a LEFT JOIN {cleaned_subquery(latest("remaining"))} AS b
    ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.sku IS NOT DISTINCT FROM b.sku
WHERE a.source_file IN (FROM withdrawn)
"""
