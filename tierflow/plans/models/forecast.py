"""Revenue forecasting with a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    dayofweek,
    explode,
    isnotnull,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
)

from tierflow.operators.calendars import fill_missing_dates

# Separating the trend from day-of-week effects requires two observations of every weekday.
MIN_HISTORY_DAYS = 14


def forecast_revenue(lines: DataFrame, weeks: int = 2) -> DataFrame:
    """Forecast daily revenue per category for `weeks` weeks after the last order date. Days without lines count as 0.

    Least squares with one intercept per weekday has a closed-form solution: the slope is the pooled within-weekday
    covariance divided by the pooled variance, and each weekday's regression line passes through its own means.
    All categories can therefore be fitted at once with two aggregations.
    """
    daily = (
        lines.filter(isnotnull("date"))
        .groupBy("category", "date")
        .agg(F.sum("amount").alias("revenue"))
    )
    epoch_day = unix_date("date")
    weekday_stats = (
        fill_missing_dates(daily, "date", by=["category"])
        .groupBy("category", dayofweek("date"))
        .agg(
            count("*").alias("days"),
            F.max("date").alias("last_date"),
            avg(epoch_day).alias("mean_day"),
            avg("revenue").alias("mean_revenue"),
            regr_sxy("revenue", epoch_day).alias("covariation"),
            regr_sxx("revenue", epoch_day).alias("variation"),
        )
    )
    category_window = Window.partitionBy("category")
    fitted = weekday_stats.withColumns(
        {
            "history_days": F.sum("days").over(category_window),
            "slope": try_divide(
                F.sum("covariation").over(category_window),
                F.sum("variation").over(category_window),
            ),
        }
    ).filter(col("history_days") >= MIN_HISTORY_DAYS)

    forecast_dates = array(
        *[date_add("last_date", 7 * week) for week in range(1, weeks + 1)]
    )
    forecast = col("mean_revenue") + col("slope") * (epoch_day - col("mean_day"))
    return fitted.withColumn("date", explode(forecast_dates)).select(
        "category", "date", forecast.alias("forecast_revenue")
    )
