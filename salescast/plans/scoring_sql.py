"""DuckDB SQL equivalents of the jobs that evaluate archived predictions."""

_HELD_OUT = """
SELECT *, predicted_units_sold - units_sold AS error
FROM forecast_archive
WHERE split IN ('Validation', 'Test') AND predicted_units_sold IS NOT NULL
"""

RANKED_SCORES = f"""
SELECT run_date, make, body_type, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       count(*) AS n,
       row_number() OVER (PARTITION BY run_date ORDER BY round(mae, 6), make, body_type) AS mae_rank
FROM ({_HELD_OUT})
GROUP BY run_date, make, body_type
"""

SPLIT_BANDS = """
SELECT run_date, make, body_type, split, min(year_month) AS first_month,
       max(year_month) AS last_month, min(units_sold) - 1 AS band_low,
       max(units_sold) + 1 AS band_high, count(*) AS row_count
FROM forecast_archive
GROUP BY ALL
"""

CHART_DATA = f"""
SELECT run_date, mae_rank::INT AS series_rank,
       regexp_replace(make || '_' || body_type, '[ /]', '_', 'g') AS slug,
       make, body_type, year_month, split, units_sold, predicted_units_sold, band_low, band_high
FROM forecast_archive
JOIN ({RANKED_SCORES}) USING (run_date, make, body_type)
JOIN ({SPLIT_BANDS}) USING (run_date, make, body_type, split)
WHERE mae_rank <= 5
"""

SCALE_FREE_ERRORS = f"""
WITH changes AS (
    SELECT run_date, make, body_type, avg(units_sold) - lag(avg(units_sold)) OVER (
               PARTITION BY run_date, make, body_type ORDER BY year_month
           ) AS change
    FROM forecast_archive
    WHERE split = 'Train'
    GROUP BY run_date, make, body_type, year_month
), scales AS (
    SELECT run_date, make, body_type, avg(abs(change)) AS scale FROM changes GROUP BY ALL
)
SELECT run_date, make, body_type, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(units_sold), 0) AS wape, mae / nullif(scale, 0) AS mase
FROM ({_HELD_OUT})
LEFT JOIN scales USING (run_date, make, body_type)
WHERE split = 'Test'
GROUP BY run_date, make, body_type, scale
"""

ERROR_SUMMARY = f"""
WITH per_series AS (
    SELECT run_date, body_type, count(*) AS series_count, sum(n)::BIGINT AS n, min(mae) AS best_mae,
           median(mae) AS median_mae, avg(mae) AS mean_mae, max(mae) AS worst_mae
    FROM ({RANKED_SCORES})
    GROUP BY run_date, ROLLUP (body_type)
), pooled AS (
    SELECT run_date, body_type, avg(abs(error)) AS pooled_mae,
           sqrt(avg(error * error)) AS pooled_rmse
    FROM ({_HELD_OUT})
    GROUP BY run_date, ROLLUP (body_type)
)
SELECT per_series.*, pooled_mae, pooled_rmse
FROM per_series
JOIN pooled
  ON per_series.run_date = pooled.run_date
 AND per_series.body_type IS NOT DISTINCT FROM pooled.body_type
"""

RUN_DRIFT = f"""
WITH pairs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run_date
    FROM forecast_archive
    GROUP BY run_date
), compared AS (
    SELECT pairs.run_date, make, body_type, prev_run_date,
           max(scores.mae) FILTER (scores.run_date = pairs.run_date) AS mae,
           max(scores.mae) FILTER (scores.run_date = prev_run_date) AS prev_mae
    FROM pairs
    JOIN ({RANKED_SCORES}) scores ON scores.run_date IN (pairs.run_date, prev_run_date)
    WHERE prev_run_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN prev_mae IS NULL THEN 'new'
               WHEN mae IS NULL THEN 'dropped'
               WHEN mae > 1.25 * prev_mae THEN 'worse'
               WHEN prev_mae > 1.25 * mae THEN 'better'
               ELSE 'steady' END AS status
FROM compared
"""

PREDICTION_INTERVALS = """
WITH ratios AS (
    SELECT *, greatest(predicted_units_sold, 1) AS base,
           abs(units_sold - predicted_units_sold) / base AS ratio
    FROM forecast_archive
    WHERE predicted_units_sold IS NOT NULL
), calibration AS (
    SELECT run_date, body_type, list(ratio ORDER BY ratio)[(9 * (count(*) + 1) + 9) // 10] AS q
    FROM ratios
    WHERE split = 'Validation'
    GROUP BY run_date, body_type
)
SELECT run_date, make, body_type, year_month, units_sold, predicted_units_sold,
       predicted_units_sold - q * base AS lower_bound,
       predicted_units_sold + q * base AS upper_bound,
       ratio <= q AS covered
FROM ratios
LEFT JOIN calibration USING (run_date, body_type)
WHERE split = 'Test'
"""

BOTTOM_UP_TOTALS = f"""
SELECT run_date, year_month,
       CASE grouping(make, body_type) WHEN 1 THEN 'make' WHEN 2 THEN 'body_type' ELSE 'market' END
       AS scope,
       make, body_type, count(DISTINCT (make, body_type)) AS series_count,
       sum(units_sold)::BIGINT AS actual_units, sum(predicted_units_sold) AS predicted_units,
       100 * (predicted_units - actual_units) / nullif(actual_units, 0) AS error_pct
FROM ({_HELD_OUT})
GROUP BY run_date, year_month, GROUPING SETS (make, body_type, ())
"""
