"""Validation of landing files, read as text lines (file_name, line_no, line_text).

A file's header is the line with the lowest line number. Individual records are never joined to their header:
all lines are aggregated first, and the header is then subtracted from the counts in that small result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    format_string,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from tierflow.functions.measures import sum_where
from tierflow.functions.names import NAMELESS, NUMBERED_NAME, snake_case_column
from tierflow.functions.parsing import (
    split_csv_line,
    csv_unquote,
    is_blank,
    is_decimal_text,
    is_integer_text,
)
from tierflow.operators.joins import broadcast_if_small
from tierflow.schema import EXPORT_COLUMNS
from tierflow.sources.workspace import measure


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number (`header_line`) and array of unquoted header fields (`raw_names`).

    Finds the minimum line number first and joins back for the text, to avoid sorting the text column.
    """
    first_lines = measure(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    return lines.join(
        broadcast_if_small(first_lines), ["file_name", "line_no"], "left_semi"
    ).select(
        "file_name",
        col("line_no").alias("header_line"),
        transform(split_csv_line(col("line_text")), csv_unquote).alias("raw_names"),
    )


def normalize_header_names(lines: DataFrame) -> DataFrame:
    """Map each header field to a normalized column name.

    An empty or duplicate `clean_name` is not `usable`; its `final_name` is suffixed with the field's position
    to make it unique within the file.
    """
    name = col("clean_name")
    suffixed_name = format_string(
        NUMBERED_NAME, when(name == "", NAMELESS).otherwise(name), "position"
    )
    return (
        extract_file_headers(lines)
        .select("file_name", posexplode("raw_names").alias("position", "raw_name"))
        .withColumns(
            {
                "position": col("position") + 1,
                "clean_name": snake_case_column(col("raw_name")),
            }
        )
        .withColumn(
            "usable",
            (name != "")
            & (F.count("*").over(Window.partitionBy("file_name", name)) == 1),
        )
        .withColumn("final_name", when(col("usable"), name).otherwise(suffixed_name))
    )


def validate_files(
    lines: DataFrame, expected_columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Check that each file is safe to ingest by position: its header and every record's field count must match."""
    line_text = col("line_text")
    line_stats = (
        lines.groupBy(
            "file_name",
            is_blank(line_text).alias("blank"),
            size(split_csv_line(line_text)).alias("width"),
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first"))
        .join(extract_file_headers(lines), "file_name")
        .withColumn(
            "lines", col("lines") - (col("first") == col("header_line")).cast("int")
        )
        .withColumn("names", transform("raw_names", snake_case_column))
    )

    names = col("names")
    expected_names = lit(list(expected_columns))
    is_record = ~col("blank")
    counts = {
        "blank_lines": sum_where(col("blank"), "lines"),
        "records": sum_where(is_record, "lines"),
        "short_records": sum_where(is_record & (col("width") < size(names)), "lines"),
        "long_records": sum_where(is_record & (col("width") > size(names)), "lines"),
    }
    file_stats = line_stats.groupBy("file_name", "names").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return file_stats.select(
        "file_name",
        (names == expected_names).alias("header_ok"),
        size(array_except(expected_names, names)).alias("missing_columns"),
        size(F.filter(names, lambda name: ~name.isin(*expected_columns))).alias(
            "unknown_columns"
        ),
        *counts,
        (
            (names == expected_names)
            & (col("short_records") + col("long_records") == 0)
        ).alias("accepted"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header position."""
    value = col("value")
    line_text = col("line_text")
    value_type = (
        when((value == "") | col("blank"), "empty")
        .when(
            is_decimal_text(value),
            when(is_integer_text(value), "integer").otherwise("decimal"),
        )
        .when(lower(value).isin("true", "false"), "boolean")
        .otherwise("string")
    )
    fields = lines.withColumn("blank", is_blank(line_text)).select(
        "file_name",
        "line_no",
        "blank",
        posexplode(split_csv_line(line_text)).alias("offset", "field"),
    )
    type_counts = (
        fields.withColumn("value", csv_unquote(col("field")))
        .groupBy(
            "file_name", (col("offset") + 1).alias("position"), value_type.alias("kind")
        )
        .agg(F.count("*").alias("values"), F.min("line_no").alias("first"))
        .withColumn(
            "has_header",
            col("first") == F.min("first").over(Window.partitionBy("file_name")),
        )
        .withColumn("values", col("values") - col("has_header").cast("int"))
    )

    def has_only_types(*allowed_types: str) -> Column:
        return sum_where(~col("kind").isin("empty", *allowed_types), "values") == 0

    inferred_type = (
        when(has_only_types(), "empty")
        .when(has_only_types("integer"), "integer")
        .when(has_only_types("integer", "decimal"), "decimal")
        .when(has_only_types("boolean"), "boolean")
        .otherwise("string")
    )
    column_types = type_counts.groupBy("file_name", "position").agg(
        sum_where(col("kind") != "empty", "values").alias("value_count"),
        inferred_type.alias("inferred_type"),
        bool_or("has_header").alias("in_header"),
    )
    return column_types.filter("in_header").drop("in_header")
