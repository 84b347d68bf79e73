"""DuckDB SQL reference queries for the time series diagnostics jobs."""

from salescast.plans.preparation_sql import MONTHLY_TOTALS

FILLED_MONTHS = f"""
WITH months AS ({MONTHLY_TOTALS}),
calendar AS (
    SELECT make, body_type, unnest(generate_series(min(t), max(t))) AS t
    FROM months
    GROUP BY make, body_type
)
SELECT calendar.make, calendar.body_type,
       (below.year_month + to_months((calendar.t - below.t)::INT))::DATE AS year_month,
       below.t = above.t AS observed,
       CASE WHEN observed THEN below.units_sold ELSE 0 END AS units_sold,
       below.units_sold + (above.units_sold - below.units_sold) * (calendar.t - below.t)
                          / greatest(above.t - below.t, 1) AS interpolated_units
FROM calendar
ASOF JOIN months below USING (make, body_type, t)
ASOF JOIN months above
  ON calendar.make = above.make AND calendar.body_type = above.body_type AND calendar.t <= above.t
"""

SELLING_SPELLS = f"""
WITH gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY make, body_type ORDER BY t) - 1 AS gap
    FROM ({MONTHLY_TOTALS})
), numbered AS (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 0) OVER (PARTITION BY make, body_type ORDER BY t)
              AS spell_no
    FROM gaps
)
SELECT make, body_type, spell_no::INT AS spell_no, min(year_month) AS first_month,
       max(year_month) AS last_month, count(*)::INT AS months,
       sum(units_sold)::BIGINT AS total_units, nullif(max(gap), 0)::INT AS gap_before,
       max(year_month) = (SELECT max(year_month) FROM sales_history) AS ongoing
FROM numbered
GROUP BY make, body_type, spell_no
"""

DEMAND_CLASSES = f"""
SELECT make, body_type, count(*) AS months, sum(waited)::DOUBLE / count(waited) AS mean_interval,
       var_samp(units_sold) / avg(units_sold) ** 2 AS variation,
       CASE WHEN mean_interval <= 1.32 THEN if(variation <= 0.49, 'smooth', 'erratic')
            ELSE if(variation <= 0.49, 'intermittent', 'lumpy') END AS pattern
FROM (SELECT *, t - lag(t) OVER (PARTITION BY make, body_type ORDER BY t) AS waited FROM ({MONTHLY_TOTALS}))
GROUP BY make, body_type
HAVING count(*) > 1
"""

_NEIGHBOURHOODS = f"""
SELECT own.*, near.t - own.t AS distance, near.units_sold AS near_units
FROM ({MONTHLY_TOTALS}) own
JOIN ({MONTHLY_TOTALS}) near USING (make, body_type)
WHERE abs(near.t - own.t) <= 6
"""

SEASONAL_INDICES = f"""
WITH trends AS (
    SELECT make, body_type, year_month, units_sold,
           sum(near_units::DOUBLE / CASE WHEN abs(distance) = 6 THEN 2 ELSE 1 END) / 12 AS trend
    FROM ({_NEIGHBOURHOODS})
    GROUP BY ALL
    HAVING count(*) = 13
)
SELECT make, body_type, month(year_month)::INT AS month, count(*)::INT AS ratios,
       avg(units_sold / trend) AS seasonal_index
FROM trends
WHERE trend <> 0
GROUP BY ALL
"""

OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(near_units) OVER (PARTITION BY make, body_type, t) AS local_median
    FROM ({_NEIGHBOURHOODS})
)
SELECT make, body_type, year_month, units_sold, local_median,
       median(abs(near_units - local_median)) AS local_mad,
       CASE WHEN units_sold > local_median THEN 'spike' ELSE 'dip' END AS direction
FROM centred
GROUP BY make, body_type, year_month, units_sold, local_median
HAVING count(*) >= 7 AND abs(units_sold - local_median) > 6 * local_mad
"""
