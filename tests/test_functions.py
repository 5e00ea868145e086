"""Tests for column expressions against hand-computed values. The malformed inputs are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from tests.samples import csv_line
from tests.support import create_df
from tierflow.functions import measures, orders, parsing


def assert_maps(spark, expression, expected: dict, column: str = "text") -> None:
    df = create_df(spark, [(text,) for text in expected], column)
    assert dict(df.select(column, expression).collect()) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def text(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})
    return col("text")


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark, text):
    invalid = [
        None,
        "",
        "2-3-24",
        "02-30-24",
        "02-29-23",
        "13-01-24",
        " 01-15-24",
        "01-15-24\n",
        "01/15/24",
    ]
    valid = {
        "02-29-24": date(2024, 2, 29),
        "01-15-75": date(2075, 1, 15),
        "12-31-00": date(2000, 12, 31),
    }
    assert_maps(spark, parsing.parse_date(text), dict.fromkeys(invalid) | valid)


def test_parse_number_accepts_only_finite_decimals(spark, text):
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1,299.00",
        "1d",
        "0x10",
        "\t1",
        "٣",
    ]
    valid = {" 649.5 ": 649.5, "-5": -5.0, "5.": 5.0, ".5": 0.5, "+1.2E3": 1200.0}
    assert_maps(spark, parsing.parse_number(text), dict.fromkeys(invalid) | valid)


def test_integer_parsing_truncates_toward_zero_and_rejects_overflow(spark, text):
    invalid = [None, "x", "2147483648", "-2147483649", "3e9"]
    valid = {
        "2.0": 2,
        "1.9": 1,
        "-1.9": -1,
        "-.5": 0,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert_maps(
        spark,
        parsing.parse_truncated_integer(text, "int"),
        dict.fromkeys(invalid) | valid,
    )


def test_bigint_parsing_preserves_precision(spark, text):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        "048213.0": 48213,
        "9223372036854775808": None,
    }
    assert_maps(spark, parsing.parse_truncated_integer(text, "bigint"), expected)


def test_parse_exact_integer_rejects_fractions(spark, text):
    assert_maps(
        spark,
        parsing.parse_exact_integer(text, "int"),
        {"2.0": 2, "1.5": None, "15e-1": None, "1.5e1": 15},
    )


def test_parse_boolean_accepts_only_true_and_false(spark, text):
    assert_maps(
        spark,
        parsing.parse_boolean(text),
        {" TRUE ": True, "false": False, "yes": None, "1": None},
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['say "hi", ' * 20_000, ""])
    fields = transform(parsing.split_csv_line(col("text")), parsing.csv_unquote)
    assert_maps(spark, fields, {csv_line(record): record for record in records})


def test_total_revenue_preserves_cent_precision_in_large_sums(spark):
    amount = when(col("id") == 0, 6e13).otherwise(399.99).alias("amount")
    df = spark.range(0, 100_001, numPartitions=1).select(amount)
    precise_sum, naive_sum = df.agg(
        measures.total_revenue(), measures.round_money(F.sum("amount"))
    ).first()
    assert precise_sum == 6e13 + 39_999_000 != naive_sum


def test_status_class_ignores_case_and_surrounding_spaces(spark):
    expected = {
        " CANCELLED ": "Cancelled",
        "shipped - lost": "Shipped",
        "Pending - Unpaid": "Pending",
    }
    others = dict.fromkeys([None, "", "Shipping Soon", "Cancelled by Buyer"], "Other")
    assert_maps(spark, orders.status_class(), expected | others, "status")


def test_promotion_codes_are_trimmed_and_distinct(spark):
    expected = {None: [], " , ": [], " A ,A,, b c ,a": ["A", "b c", "a"]}
    assert_maps(spark, orders.promotion_codes(), expected, "promotion_ids")
