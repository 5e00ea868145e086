"""Convert raw Bronze rows to typed Silver rows. Invalid values become null or a default; no row is rejected."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tierflow.functions.parsing import (
    empty_to_null,
    parse_boolean,
    parse_date,
    parse_number,
    parse_truncated_integer,
)


@dataclass(frozen=True)
class ColumnRule:
    """Cleaning rule for a raw string column: an optional parser and an optional default for nulls."""

    parse: Callable[[Column], Column] | None = None
    default: str | float | None = None

    def apply(self, raw_col: Column) -> Column:
        """Parse the column and fill nulls with the default, where configured."""
        value = self.parse(raw_col.cast("string")) if self.parse else raw_col
        return value if self.default is None else coalesce(value, lit(self.default))


# Parsers and null defaults for Silver columns.
SILVER_RULES = {
    "date": ColumnRule(parse_date),
    "qty": ColumnRule(lambda col: parse_truncated_integer(col, "int")),
    "amount": ColumnRule(parse_number, default=0.0),
    # The export writes postal codes as floats, such as '130864.0'.
    "ship_postal_code": ColumnRule(
        lambda col: parse_truncated_integer(col, "bigint").cast("string")
    ),
    "b2b": ColumnRule(parse_boolean),
    "category": ColumnRule(empty_to_null),
    "currency": ColumnRule(default="INR"),
    "status": ColumnRule(default="Unknown"),
    "courier_status": ColumnRule(default="Unknown"),
}

# Spreadsheet tools give a column without a header a name such as 'Unnamed: 22'.
_UNNAMED_COLUMN_PATTERN = re.compile(r"unnamed_+\d+")


def clean_column(name: str, rules: Mapping[str, ColumnRule] = SILVER_RULES) -> Column:
    """Return the expression that cleans the named Bronze column for Silver."""
    return rules.get(name, ColumnRule()).apply(F.col(name)).alias(name)


def clean_rows(
    bronze_df: DataFrame, rules: Mapping[str, ColumnRule] = SILVER_RULES
) -> DataFrame:
    """Apply all rules in one projection, drop unnamed columns and put `date` last."""
    columns = [
        name
        for name in bronze_df.columns
        if name != "date" and not _UNNAMED_COLUMN_PATTERN.fullmatch(name)
    ]
    return bronze_df.select(*[clean_column(name, rules) for name in (*columns, "date")])


def normalize_for_storage(lines_df: DataFrame) -> DataFrame:
    """Convert empty categories to null in already typed lines, to match cleaned Silver rows."""
    return lines_df.withColumn("category", clean_column("category"))
