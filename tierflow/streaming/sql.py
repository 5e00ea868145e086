"""DuckDB reference SQL for the final results of streaming queries that have no batch equivalent."""

from tierflow.plans.sql import (
    IS_CANCELLED,
    LANDED_FILES,
    TOTAL_REVENUE,
    UNIQUE_ORDERS,
    latest,
    merged_subquery,
    to_utc,
)

REPLAY_LOG = f"""
WITH {LANDED_FILES},
files AS (SELECT file_name, {to_utc("min(landed_at)")}::DATE AS landing_day FROM landing_lines GROUP BY file_name)
SELECT landing_day, (row_number() OVER (ORDER BY landing_day))::INTEGER AS batch_no,
       count(DISTINCT file_name) AS file_count, count(*) AS records,
       (sum(count(*)) OVER (ORDER BY landing_day))::BIGINT AS bronze_rows
FROM records JOIN files USING (file_name) GROUP BY landing_day
"""

CORRECTED_STATUS_FULFILLMENT = f"""
SELECT status, fulfilment, count(*) AS line_count, {UNIQUE_ORDERS}, {TOTAL_REVENUE}
FROM {merged_subquery()} GROUP BY status, fulfilment
"""

WINDOW_QUALITY = f"""
SELECT window_start, window_start + INTERVAL 3 DAY AS window_end, category, count(*) AS row_count,
       count(*) FILTER (order_id IS NULL OR sku IS NULL) AS missing_keys,
       count(*) FILTER (amount IS NULL) AS missing_amounts, count(*) FILTER ({IS_CANCELLED}) AS cancelled_rows
FROM (SELECT *, ({to_utc("ingest_timestamp")}::DATE - unnest([0, 1, 2]))::TIMESTAMP AS window_start FROM bronze_lines)
GROUP BY window_start, category
"""

UNSHIPPED_ALERTS = f"""
WITH timed AS (
    SELECT *, {to_utc("min(ingest_timestamp) OVER (PARTITION BY order_id, sku)")} AS first_seen,
           {to_utc("max(ingest_timestamp) OVER ()")} AS clock
    FROM bronze_lines)
SELECT order_id, sku, fulfilment, first_seen, {to_utc("ingest_timestamp")} AS last_seen
FROM {latest("timed")}
WHERE lower(trim(courier_status, ' ')) = 'unshipped' AND NOT {IS_CANCELLED} AND first_seen + INTERVAL 72 HOUR < clock
"""
