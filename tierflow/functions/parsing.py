"""Strict parsers for raw strings. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Matches one CSV field and its trailing comma. Possessive quantifiers avoid a stack overflow on long quoted fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only spaces. Never returns null."""
    return text.isNull() | (trim(text) == "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Spaces are preserved."""
    return when(text != "", text)


def is_integer_text(text: Column) -> Column:
    """Return whether the string is an optionally signed integer of any length."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal_text(text: Column) -> Column:
    """Match a decimal number with optional sign, fraction and exponent. Rejects 'NaN', '1,299.00' and '1d'."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict MM-dd-yy format (years 2000-2099), regardless of the session's parser policy."""
    iso_text = concat(lit("20"), substring(text, 7, 2), lit("-"), substring(text, 1, 5))
    return when(text.rlike(_DATE_PATTERN), iso_text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces."""
    value = text.try_cast("double")
    return when(is_decimal_text(trim(text)) & (F.abs(value) < float("inf")), value)


def parse_truncated_integer(text: Column, integer_type: str) -> Column:
    """Parse a number and truncate it toward zero, returning null if it overflows `integer_type`.

    Plain decimals are truncated as strings, because casting to double would corrupt the last digits of a long code.
    """
    trimmed = trim(text)
    integer_part = substring_index(trimmed, ".", 1)
    needs_double_cast = (
        trimmed.contains("e") | trimmed.contains("E") | integer_part.isin("", "+", "-")
    )
    parsed_via_double = trimmed.try_cast("double").try_cast(integer_type)
    value = when(needs_double_cast, parsed_via_double).otherwise(
        integer_part.try_cast(integer_type)
    )
    return when(is_decimal_text(trimmed), value)


def parse_exact_integer(text: Column, integer_type: str) -> Column:
    """Parse a number with no fractional part: '2.0' returns 2 and '1.5' returns null."""
    return when(
        text.try_cast("double") % 1 == 0, parse_truncated_integer(text, integer_type)
    )


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively. Unlike a cast, this rejects 'y', 'no' and '1'."""
    normalized = lower(trim(text))
    return when(normalized == "true", True).when(normalized == "false", False)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving quotes and trailing empty fields."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def csv_unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_csv_line`."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
