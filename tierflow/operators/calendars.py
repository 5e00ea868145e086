"""Gap filling for daily metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tierflow.sources.workspace import measure


def fill_missing_dates(
    daily: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group for every date from the global minimum to the global maximum.

    `daily` has one row per group and non-null date; its other columns are numeric and are zero-filled on added
    dates. Each row is exploded over the gap that follows it, which avoids joining a date spine.
    """
    table = measure(daily, first=F.min(date_col), last=F.max(date_col))
    min_date, max_date = (
        lit(table.figures[bound]).cast("date") for bound in ("first", "last")
    )
    window = Window.partitionBy(*by).orderBy(date_col)
    start = when(row_number().over(window) == 1, min_date).otherwise(col(date_col))
    end = coalesce(date_sub(lead(date_col).over(window), 1), max_date)
    filled = table.rows.withColumn("_days", sequence(start, end)).withColumn(
        "_day", explode("_days")
    )

    metric_cols = [name for name in daily.columns if name not in (*by, date_col)]
    is_original_date = col("_day") == col(date_col)
    return filled.select(
        *by,
        col("_day").alias(date_col),
        *[
            when(is_original_date, col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ],
    )
