"""Strict validation of Bronze rows, exposing data quality issues that lenient cleaning would hide."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, explode, split, when

from tierflow.errors import VerificationError
from tierflow.functions.measures import percent
from tierflow.functions.parsing import (
    is_blank,
    parse_date,
    parse_number,
    parse_truncated_integer,
)
from tierflow.session import run_concurrently
from tierflow.sources.tables import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Row counts from a validation run. A row is counted under every rule it violates."""

    accepted_rows: int
    quarantined_rows: int
    rows_by_reason: dict[str, int]


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to a non-null condition that is true on violation. Null `qty` and `amount` are allowed."""
    qty, amount = col("qty"), col("amount")
    return {
        "missing_key": is_blank(col("order_id")) | is_blank(col("sku")),
        "bad_date": parse_date(col("date")).isNull(),
        "bad_qty": qty.isNotNull() & parse_truncated_integer(qty, "int").isNull(),
        "bad_amount": amount.isNotNull() & parse_number(amount).isNull(),
    }


def split_valid_and_malformed(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid and malformed DataFrames, adding a `reasons` column to the latter."""
    rules = build_violation_conditions()
    is_malformed = reduce(or_, rules.values())
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return bronze_df.filter(~is_malformed), bronze_df.filter(is_malformed).withColumn(
        "reasons", reasons
    )


def quarantine_rows(
    bronze_df: DataFrame, accepted_path: str, quarantine_path: str
) -> QuarantineReport:
    """Write valid and malformed rows to separate tables without a shuffle, then reconcile the row counts."""
    spark = bronze_df.sparkSession
    accepted_table = VersionedTable(spark, accepted_path)
    quarantine_table = VersionedTable(spark, quarantine_path)
    outputs = dict(
        zip((accepted_table, quarantine_table), split_valid_and_malformed(bronze_df))
    )
    accepted_version, quarantine_version = run_concurrently(
        spark, lambda table: table.overwrite(outputs[table]), outputs
    )

    total_rows = bronze_df.count()
    if accepted_version.row_count + quarantine_version.row_count != total_rows:
        raise VerificationError(
            f"{accepted_version.row_count} accepted and {quarantine_version.row_count} quarantined of {total_rows} rows"
        )

    reasons_df = quarantine_table.scan(quarantine_version).select(
        explode(split("reasons", ",")).alias("reason")
    )
    counts = dict.fromkeys(build_violation_conditions(), 0) | dict(
        reasons_df.groupBy("reason").count().collect()
    )
    report = QuarantineReport(
        accepted_version.row_count, quarantine_version.row_count, counts
    )
    log.info("%s", report)
    return report


def quality_by_file(bronze_df: DataFrame) -> DataFrame:
    """Return violation counts per rule and the percentage of malformed rows for each source file."""
    rules = build_violation_conditions()
    flags_df = bronze_df.select(
        "source_file", *[is_violated.alias(name) for name, is_violated in rules.items()]
    )
    file_stats_df = flags_df.groupBy("source_file").agg(
        count("*").alias("bronze_rows"),
        *[count_if(name).alias(name) for name in rules],
        count_if(reduce(or_, map(col, rules))).alias("bad_rows"),
    )
    return file_stats_df.withColumn(
        "bad_pct", percent(col("bad_rows"), col("bronze_rows"))
    )
