"""DuckDB SQL equivalents of the Bronze queries."""

from tierflow.plans.sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NEWEST_FIRST,
    OLDEST_FIRST,
    IS_PENDING,
    STATUS_CLASS,
    latest,
    round_money,
    number,
    to_utc,
    parse_date,
)

LATEST_ROWS = f"""
SELECT "index", order_id, date, status, qty, amount, {to_utc("ingest_timestamp")} AS ingest_timestamp, source_file,
       count(*) OVER () AS total_rows, (SELECT count(*) FROM (DESCRIBE bronze_lines))::INTEGER AS column_count
FROM bronze_lines ORDER BY {NEWEST_FIRST} LIMIT 5
"""

VALUE_TYPE_COUNTS = f"""
WITH cells AS (
    SELECT unnest(['ship_postal_code', 'qty', 'amount']) AS column_name,
           trim(unnest([ship_postal_code, qty, amount]), ' ') AS value
    FROM bronze_lines)
SELECT column_name,
       CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'blank'
            WHEN regexp_full_match(value, '{INTEGER_PATTERN}') THEN 'integer'
            WHEN regexp_full_match(value, '{DECIMAL_PATTERN}') THEN 'decimal'
            ELSE 'text' END AS value_class,
       count(*) AS row_count
FROM cells GROUP BY ALL
"""

FILE_CONTRIBUTIONS = f"""
WITH marked AS (
    SELECT source_file, ingest_timestamp,
           row_number() OVER (PARTITION BY order_id, sku ORDER BY {OLDEST_FIRST}) = 1 AS is_first,
           row_number() OVER (PARTITION BY order_id, sku ORDER BY {NEWEST_FIRST}) = 1 AS is_last,
           ingest_timestamp > min(ingest_timestamp) OVER (PARTITION BY "index") AS seen_before
    FROM bronze_lines)
SELECT source_file, {to_utc("min(ingest_timestamp)")} AS first_ingest, count(*) AS bronze_rows,
       count(*) FILTER (is_first) AS new_lines, count(*) FILTER (is_last) AS surviving_lines,
       count(*) FILTER (seen_before) AS redelivered_rows
FROM marked GROUP BY source_file
"""

_RAW_REVENUE = round_money(f"coalesce(sum({number('amount')}), 0)")

STAGE_RECONCILIATION = f"""
WITH kept AS {latest("bronze_lines")},
counts AS (
    SELECT (SELECT count(*) FROM bronze_lines) AS bronze_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_lines)) AS distinct_rows,
           (SELECT count(*) FROM kept) AS silver_rows)
SELECT bronze_rows, bronze_rows - distinct_rows AS exact_repeats, distinct_rows - silver_rows AS superseded_rows,
       silver_rows, bronze_rows - silver_rows AS rows_removed,
       (SELECT count(order_id) FROM kept) AS gold_order_lines,
       (SELECT {_RAW_REVENUE} FROM bronze_lines) AS bronze_revenue,
       (SELECT {_RAW_REVENUE} FROM kept) AS silver_revenue
FROM counts
"""

ARRIVAL_LAGS = f"""
WITH lags AS (
    SELECT ({to_utc("ingest_timestamp")}::DATE - {parse_date("date")})::INTEGER AS lag_days, count(*) AS line_count
    FROM {latest("bronze_lines", OLDEST_FIRST)} GROUP BY ALL)
SELECT *, 100.0 * (SELECT sum(line_count) FROM lags WHERE lag_days <= own.lag_days)
              / (SELECT sum(line_count) FROM lags WHERE lag_days IS NOT NULL)::DOUBLE AS cumulative_pct
FROM lags AS own
"""


def _state_periods_sql(state_expr: str) -> str:
    return f"""(
    WITH starts AS (
        SELECT * FROM (SELECT *, {state_expr} AS state FROM bronze_lines)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id, sku ORDER BY {OLDEST_FIRST}))
    SELECT order_id, sku, (row_number() OVER line)::INTEGER AS period_no, state, lead(state) OVER line AS next_state,
           {to_utc("ingest_timestamp")} AS valid_from, {to_utc("lead(ingest_timestamp) OVER line")} AS valid_to
    FROM starts WINDOW line AS (PARTITION BY order_id, sku ORDER BY {OLDEST_FIRST}))"""


STATUS_HISTORY = f"""
SELECT order_id, sku, period_no, state AS status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM {_state_periods_sql("coalesce(status, 'Unknown')")}
"""

STATUS_TRANSITIONS = f"""
SELECT state AS from_class, next_state AS to_class, count(*) AS transitions,
       count(DISTINCT (order_id, sku)) AS line_count, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS hours FROM {_state_periods_sql(STATUS_CLASS)})
WHERE next_state IS NOT NULL GROUP BY ALL
"""

# CTEs for a date spine covering the ingestion period and an end-of-day snapshot of each order line.
_DAILY_STATES = f"""
dated AS (
    SELECT order_id, sku, {OLDEST_FIRST}, {to_utc("ingest_timestamp")}::DATE AS ingest_day, {IS_PENDING} AS is_open,
           {parse_date("date")} AS order_day, coalesce({number("amount")}, 0) AS value
    FROM bronze_lines),
days AS (SELECT unnest(generate_series(min(ingest_day), max(ingest_day), INTERVAL 1 DAY))::DATE AS day FROM dated),
states AS (
    SELECT * FROM days JOIN dated ON ingest_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, order_id, sku ORDER BY {NEWEST_FIRST}) = 1)"""

OPEN_BACKLOG = f"""
WITH {_DAILY_STATES},
compared AS (
    SELECT day, is_open, lag(is_open, 1, false) OVER (PARTITION BY order_id, sku ORDER BY day) AS was_open
    FROM states)
SELECT day, count(*) FILTER (is_open) AS open_lines, count(*) FILTER (is_open AND NOT was_open) AS opened,
       count(*) FILTER (was_open AND NOT is_open) AS closed
FROM compared GROUP BY day
"""

REVENUE_RESTATEMENTS = f"""
WITH {_DAILY_STATES},
grid AS (
    SELECT order_day, unnest((SELECT list(day) FROM days)) AS day
    FROM (SELECT DISTINCT order_day FROM dated WHERE order_day IS NOT NULL)),
reported AS (
    SELECT order_day AS date, day AS as_of_day, {round_money("coalesce(sum(value), 0)")} AS reported_revenue
    FROM grid LEFT JOIN states USING (order_day, day) GROUP BY ALL)
SELECT *, {round_money("reported_revenue - lag(reported_revenue, 1, 0) OVER (PARTITION BY date ORDER BY as_of_day)")}
              AS revenue_change
FROM reported QUALIFY revenue_change <> 0
"""
