"""DuckDB SQL fragments shared by the reference queries in the `sql` modules.

The queries read the tables in a data directory as views. They favor readability over scalability and use
none of the Spark code, so they serve as an independent check of its results.
"""

IS_CANCELLED = "coalesce(lower(trim(status, ' ')) = 'cancelled', false)"
IS_SHIPPED = "coalesce(lower(trim(status, ' ')) LIKE 'shipped%', false)"
IS_PENDING = "coalesce(lower(trim(status, ' ')) LIKE 'pending%', false)"
HAS_PROMOTION = "coalesce(trim(promotion_ids, ' ') <> '', false)"
STATUS_CLASS = f"""
    CASE WHEN {IS_CANCELLED} THEN 'Cancelled' WHEN {IS_SHIPPED} THEN 'Shipped' WHEN {IS_PENDING} THEN 'Pending'
         ELSE 'Other' END"""

OLDEST_FIRST = 'ingest_timestamp, "index", source_file'
NEWEST_FIRST = 'ingest_timestamp DESC, "index" DESC, source_file DESC'

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def is_blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"coalesce(trim({expr}, ' ') = '', true)"


def round_money(amount: str) -> str:
    """Return SQL that rounds an amount half up to 2 decimal places."""
    return f"round(({amount})::DECIMAL(38, 6), 2)::DOUBLE"


def parse_date(expr: str) -> str:
    """Return SQL that parses an MM-dd-yy string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
        THEN try_strptime(left({expr}, 6) || '20' || right({expr}, 2), '%m-%d-%Y')::DATE END"""


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{DECIMAL_PATTERN}') AND isfinite({value})
        THEN {value} END"""


def parse_boolean(expr: str) -> str:
    """Return SQL that parses 'true' or 'false' as a boolean, or null if invalid."""
    return f"CASE lower(trim({expr}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def snake_case(name: str) -> str:
    """Return SQL that normalizes a header name to a snake_case column name."""
    return f"trim(regexp_replace(lower({name}), '[^a-z0-9]+', '_', 'g'), '_')"


def latest(relation: str, order_by: str = NEWEST_FIRST) -> str:
    """Return a subquery that deduplicates order lines, keeping the first row by `order_by`."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY {order_by}) = 1)"


def cleaned_subquery(relation: str) -> str:
    """Return a subquery that applies Silver's types and defaults to raw rows."""
    return f"""(
    SELECT * EXCLUDE (date, unnamed_22) REPLACE (
               coalesce(status, 'Unknown') AS status,
               coalesce(courier_status, 'Unknown') AS courier_status,
               coalesce(currency, 'INR') AS currency,
               nullif(category, '') AS category,
               try_cast(trunc({number("qty")}) AS INTEGER) AS qty,
               coalesce({number("amount")}, 0) AS amount,
               try_cast(trunc({number("ship_postal_code")}) AS BIGINT)::VARCHAR AS ship_postal_code,
               {parse_boolean("b2b")} AS b2b),
           {parse_date("raw.date")} AS date
    FROM {relation} AS raw)"""


def stored_subquery(relation: str) -> str:
    """Return a subquery that converts empty categories to null, as a table partitioned by category does."""
    return f"(SELECT * REPLACE (nullif(category, '') AS category) FROM {relation})"


def merged_subquery(condition: str = "true") -> str:
    """Return a subquery for Silver after upserting the updates that match `condition`."""
    union_sql = f"(SELECT *, 0 AS side FROM silver_lines UNION ALL SELECT *, 1 FROM silver_updates WHERE {condition})"
    return stored_subquery(
        f"(SELECT * EXCLUDE (side) FROM {latest(union_sql, NEWEST_FIRST + ', side')})"
    )


TOTAL_REVENUE = f"{round_money('sum(amount)')} AS total_revenue"
TOTAL_QTY = "sum(qty)::BIGINT AS total_qty"
UNIQUE_ORDERS = "count(DISTINCT order_id) AS unique_orders"
SALES_METRICS = (
    f"{TOTAL_REVENUE}, {TOTAL_QTY}, {UNIQUE_ORDERS}, count(order_id) AS order_lines"
)

# CTEs that split landing file lines into fields and expose the headers, remaining lines and non-blank records.
LANDED_FILES = f"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines),
headers AS (
    SELECT file_name, fields AS raw_names, [{snake_case("field")} FOR field IN fields] AS names
    FROM split_lines WHERE is_header),
later_lines AS (SELECT * FROM split_lines WHERE NOT is_header),
records AS (SELECT * FROM later_lines WHERE NOT {is_blank("line_text")})"""
