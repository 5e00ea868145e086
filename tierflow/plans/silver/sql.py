"""DuckDB SQL reference implementations of the Silver queries."""

from tierflow.plans.sql import (
    IS_CANCELLED,
    HAS_PROMOTION,
    STATUS_CLASS,
    TOTAL_REVENUE,
    UNIQUE_ORDERS,
    is_blank,
    cleaned_subquery,
    latest,
    merged_subquery,
    number,
    stored_subquery,
    to_utc,
    parse_date,
)
from tierflow.schema import EXPORT_COLUMNS

_ALL_COLUMNS = f"* REPLACE ({to_utc('ingest_timestamp')} AS ingest_timestamp)"

CURRENT_LINES = f"SELECT {_ALL_COLUMNS} FROM {cleaned_subquery(latest('bronze_lines'))}"

MERGED_LINES = f"SELECT {_ALL_COLUMNS} FROM {merged_subquery()}"

LINES_OF_CATEGORY = (
    f"SELECT {_ALL_COLUMNS} FROM silver_lines WHERE category = 'Scarf/Wrap'"
)

CATEGORY_TOTALS_BY_VERSION = f"""
WITH versions AS (
    SELECT 0 AS version, * FROM {stored_subquery("silver_lines")}
    UNION ALL SELECT 1, * FROM {merged_subquery(to_utc("ingest_timestamp") + " < TIMESTAMP '2024-02-29'")}
    UNION ALL SELECT 2, * FROM {merged_subquery()})
SELECT version, category, count(*) AS row_count, {UNIQUE_ORDERS}, {TOTAL_REVENUE}
FROM versions GROUP BY version, category
"""

CATEGORY_TOTALS_BY_TIMESTAMP = f"""
SELECT read_at, category, version, row_count, unique_orders, total_revenue
FROM (VALUES ('commit_0', 0), ('commit_1', 1), ('before_commit_2', 1), ('now', 2)) AS instants(read_at, version)
JOIN ({CATEGORY_TOTALS_BY_VERSION}) USING (version)
"""

_COMPARED_COLUMNS = sorted(
    {*EXPORT_COLUMNS, "ingest_timestamp", "source_file"} - {"unnamed_22"}
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"""CASE WHEN a."{name}" IS DISTINCT FROM b."{name}" THEN '{name}' END"""
    for name in _COMPARED_COLUMNS
)

CHANGED_LINES = f"""
WITH a AS {latest(stored_subquery("silver_lines"))},
b AS (SELECT * FROM {merged_subquery()} WHERE order_id IS NOT NULL AND sku IS NOT NULL)
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.sku, b.sku) AS sku,
       CASE WHEN a."index" IS NULL THEN 'inserted' WHEN b."index" IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       CASE WHEN change_type = 'updated' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
       a.status AS old_status, b.status AS new_status, a.amount AS old_amount, b.amount AS new_amount
FROM a FULL JOIN b ON a.order_id = b.order_id AND a.sku = b.sku
WHERE changed_columns IS DISTINCT FROM ''
"""

_CHECKED_ROWS = f"""(
    SELECT *, {is_blank("order_id")} OR {is_blank("sku")} AS missing_key,
           {parse_date("date")} IS NULL AS bad_date,
           qty IS NOT NULL AND try_cast(trunc({number("qty")}) AS INTEGER) IS NULL AS bad_qty,
           amount IS NOT NULL AND {number("amount")} IS NULL AS bad_amount
    FROM bronze_lines)"""

QUARANTINED_ROWS = f"""
SELECT "index", source_file, order_id, sku, date, qty, amount,
       concat_ws(',', if(missing_key, 'missing_key', NULL), if(bad_date, 'bad_date', NULL),
                 if(bad_qty, 'bad_qty', NULL), if(bad_amount, 'bad_amount', NULL)) AS reasons
FROM {_CHECKED_ROWS} WHERE reasons <> ''
"""

QUALITY_BY_FILE = f"""
SELECT source_file, count(*) AS bronze_rows, count(*) FILTER (missing_key) AS missing_key,
       count(*) FILTER (bad_date) AS bad_date, count(*) FILTER (bad_qty) AS bad_qty,
       count(*) FILTER (bad_amount) AS bad_amount,
       count(*) FILTER (missing_key OR bad_date OR bad_qty OR bad_amount) AS bad_rows,
       100 * bad_rows / bronze_rows AS bad_pct
FROM {_CHECKED_ROWS} GROUP BY source_file
"""

DERIVED_COLUMNS = f"""
SELECT "index", order_id, sku, status, year(date)::INTEGER AS order_year, month(date)::INTEGER AS order_month,
       {STATUS_CLASS} AS normalized_status, {IS_CANCELLED} AS is_cancelled, {HAS_PROMOTION} AS has_promotion
FROM silver_lines
"""

ZERO_FILLED_AMOUNTS = f"""
SELECT "index", order_id, sku, status, if({IS_CANCELLED}, coalesce(amount, 0), amount) AS amount,
       CASE WHEN amount IS NOT NULL THEN 'given' WHEN {IS_CANCELLED} THEN 'zero_filled' ELSE 'missing' END
           AS amount_source
FROM order_report
"""

LABELLED_ADDRESSES = f"""
SELECT "index", order_id, sku,
       if({is_blank("ship_city")}, 'UNKNOWN', ship_city) AS ship_city,
       if({is_blank("ship_state")}, 'UNKNOWN', ship_state) AS ship_state,
       if({is_blank("ship_postal_code")}, 'UNKNOWN', ship_postal_code) AS ship_postal_code,
       NOT ({is_blank("ship_city")} OR {is_blank("ship_state")} OR {is_blank("ship_postal_code")}) AS address_complete
FROM silver_lines
"""
