"""DuckDB SQL equivalent of the revenue forecast. The other models are tested by their error on held-out lines."""

from tierflow.plans.gold.sql import CATEGORY_CALENDAR

REVENUE_FORECAST = f"""
WITH {CATEGORY_CALENDAR},
history AS (
    SELECT c.category, c.date, c.date - DATE '2000-01-01' AS day, coalesce(sum(amount), 0) AS revenue
    FROM calendar AS c LEFT JOIN dated AS d ON d.category IS NOT DISTINCT FROM c.category AND d.date = c.date
    GROUP BY c.category, c.date),
centred AS (
    SELECT *, day - avg(day) OVER same_weekday AS day_offset, avg(revenue) OVER same_weekday AS usual_revenue
    FROM history WINDOW same_weekday AS (PARTITION BY category, dayofweek(date))),
last_fortnight AS (
    SELECT *, regr_slope(revenue - usual_revenue, day_offset) OVER own AS slope
    FROM centred WINDOW own AS (PARTITION BY category)
    QUALIFY count(*) OVER own >= 14 AND day > max(day) OVER own - 14)
SELECT category, date + 14 AS date, usual_revenue + slope * (day_offset + 14) AS forecast_revenue
FROM last_fortnight
"""
