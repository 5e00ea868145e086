"""DuckDB SQL equivalents of the landing queries."""

from tierflow.plans.sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    LANDED_FILES,
    is_blank,
    parse_boolean,
    number,
    parse_date,
)
from tierflow.schema import EXPORT_COLUMNS

HEADER_NAMES = f"""
WITH {LANDED_FILES},
named AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS position,
           unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM headers)
SELECT *, clean_name <> '' AND count(*) OVER (PARTITION BY file_name, clean_name) = 1 AS usable,
       CASE WHEN usable THEN clean_name
            ELSE coalesce(nullif(clean_name, ''), 'column') || '__' || position END AS final_name
FROM named
"""

FILE_VALIDATION = f"""
WITH {LANDED_FILES},
files AS (SELECT *, {list(EXPORT_COLUMNS)} AS expected FROM headers)
SELECT file_name, names = expected AS header_ok,
       len([name FOR name IN expected IF NOT list_contains(names, name)])::INTEGER AS missing_columns,
       len([name FOR name IN names IF NOT list_contains(expected, name)])::INTEGER AS unknown_columns,
       (SELECT count(*) FROM later_lines WHERE file_name = f.file_name AND {is_blank("line_text")}) AS blank_lines,
       (SELECT count(*) FROM records WHERE file_name = f.file_name) AS records,
       (SELECT count(*) FROM records WHERE file_name = f.file_name AND len(fields) < len(names)) AS short_records,
       (SELECT count(*) FROM records WHERE file_name = f.file_name AND len(fields) > len(names)) AS long_records,
       header_ok AND NOT EXISTS (FROM records WHERE file_name = f.file_name AND len(fields) <> len(names))
           AS accepted
FROM files AS f
"""

COLUMN_TYPES = f"""
WITH {LANDED_FILES},
cells AS (
    SELECT file_name, position, nullif(fields[position], '') AS value
    FROM (SELECT file_name, generate_subscripts(names, 1)::INTEGER AS position FROM headers)
    LEFT JOIN records USING (file_name))
SELECT file_name, position, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '{INTEGER_PATTERN}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'decimal'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, position
"""

_FIELDS_BY_NAME = ", ".join(
    f"nullif(fields[list_position(names, '{c}')], '') AS \"{c}\""
    for c in EXPORT_COLUMNS
)

TYPED_RECORDS = f"""
WITH {LANDED_FILES},
bound AS (SELECT {_FIELDS_BY_NAME}, file_name AS source_file FROM records JOIN headers USING (file_name)),
parsed AS (
    SELECT * REPLACE ({number('"index"')} AS "index", {number("qty")} AS qty, {number("amount")} AS amount,
                      {number("ship_postal_code")} AS ship_postal_code, {parse_boolean("b2b")} AS b2b)
    FROM bound)
SELECT * REPLACE (CASE WHEN "index" = trunc("index") THEN try_cast("index" AS BIGINT) END AS "index",
                  CASE WHEN qty = trunc(qty) THEN try_cast(qty AS INTEGER) END AS qty)
FROM parsed
"""

DAILY_FILES = f"""
SELECT date, 'sales_' || coalesce(regexp_replace(date, '[-/ ]', '_', 'g'), 'nan') || '.csv' AS file_name,
       coalesce({parse_date("date")}, DATE '2022-01-01') AS sort_date, count(*) AS row_count
FROM (SELECT nullif(date, '') AS date FROM order_report) GROUP BY date
"""

_FIELDS_BY_POSITION = ", ".join(
    f"nullif(fields[{pos}], '') AS \"{c}\"" for pos, c in enumerate(EXPORT_COLUMNS, 1)
)

RAW_RECORDS = f"""
WITH {LANDED_FILES},
bound AS (SELECT {_FIELDS_BY_POSITION}, file_name AS source_file FROM records)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("index"), '{INTEGER_PATTERN}') THEN try_cast("index" AS BIGINT) END AS "index")
FROM bound
"""

RECORDS_BY_HEADER = f"""
WITH {LANDED_FILES},
bound AS (
    SELECT {_FIELDS_BY_NAME}, nullif(fields[list_position(names, 'note_internal')], '') AS note_internal,
           nullif(array_to_string(list_sort([
               fields[place] FOR place IN range(1, len(names) + 1)
               IF fields[place] <> ''
                  AND NOT (names[place] IN {EXPORT_COLUMNS} AND list_position(names, names[place]) = place)
           ]), '|'), '') AS added_values,
           file_name AS source_file
    FROM records JOIN headers USING (file_name))
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("index"), '{INTEGER_PATTERN}') THEN try_cast("index" AS BIGINT) END AS "index")
FROM bound
"""
