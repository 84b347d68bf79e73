"""DuckDB SQL reference queries for the naive baseline and Holt-Winters forecasts."""

from salescast.plans.patterns_sql import FILLED_MONTHS
from salescast.plans.preparation_sql import TIME_SPLIT

BASELINE_SCORES = f"""
WITH labelled AS ({TIME_SPLIT}),
train_months AS (
    SELECT make, body_type, year_month, month, avg(units_sold) AS mean, count(*) AS row_count
    FROM labelled
    WHERE split = 'Train'
    GROUP BY ALL
), by_series AS (
    SELECT make, body_type, weighted_avg(mean, row_count) AS train_mean,
           arg_max(mean, year_month) AS last_month
    FROM train_months
    GROUP BY ALL
), by_month AS (
    SELECT make, body_type, month, arg_max(mean, year_month) AS same_month
    FROM train_months
    GROUP BY ALL
), errors AS (
    SELECT make, body_type, unnest(['train_mean', 'last_month', 'same_month']) AS method,
           unnest([train_mean, last_month, coalesce(same_month, last_month)]) - units_sold AS error
    FROM labelled
    JOIN by_series USING (make, body_type)
    LEFT JOIN by_month USING (make, body_type, month)
    WHERE split <> 'Train'
)
SELECT make, body_type, method, count(*) AS n, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
"""

SMOOTHING_FORECAST = f"""
WITH RECURSIVE series AS (
    SELECT make, body_type, list(units_sold::DOUBLE ORDER BY year_month) AS y,
           max(year_month) AS last_month
    FROM ({FILLED_MONTHS})
    GROUP BY ALL
    HAVING count(*) >= 24
), smoothed (make, body_type, done, level, trend, seasons) AS (
    SELECT make, body_type, 12, list_avg(y[1:12]), (list_avg(y[13:24]) - list_avg(y[1:12])) / 12,
           [value - list_avg(y[1:12]) FOR value IN y[1:12]]
    FROM series
    UNION ALL
    SELECT make, body_type, done + 1,
           0.3 * (y[done + 1] - seasons[-12]) + 0.7 * (level + trend) AS new_level,
           0.05 * (new_level - level) + 0.95 * trend,
           list_append(seasons, 0.2 * (y[done + 1] - new_level) + 0.8 * seasons[-12])
    FROM smoothed
    JOIN series USING (make, body_type)
    WHERE done < len(y)
), ahead AS (
    SELECT *, unnest(generate_series(1, 12))::INT AS horizon
    FROM smoothed
    JOIN series USING (make, body_type)
    WHERE done = len(y)
)
SELECT make, body_type, horizon, (last_month + to_months(horizon))::DATE AS year_month,
       level + horizon * trend + seasons[horizon - 13] AS predicted_units_sold
FROM ahead
"""
