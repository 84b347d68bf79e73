"""DuckDB reference queries for the delivery streams' results after all input is processed."""

from salescast.plans.preparation_sql import USABLE_DELIVERIES
from salescast.plans.reports_sql import GROWTH_PCT

DELIVERY_GROWTH = f"""
SELECT make, strftime(year_month, '%Y-%m') AS ym, sum(units_sold)::BIGINT AS monthly_units,
       lag(monthly_units) OVER (PARTITION BY make ORDER BY year_month) AS prev_units,
       CASE WHEN prev_units > 0 THEN {GROWTH_PCT} END AS growth_pct
FROM ({USABLE_DELIVERIES})
GROUP BY make, year_month
"""

FORECAST_ALERTS = f"""
WITH expected AS (
    SELECT make, body_type, year_month, avg(predicted_units_sold) AS expected_units
    FROM forecast_archive
    WHERE predicted_units_sold IS NOT NULL
    GROUP BY make, body_type, year_month, run_date
    QUALIFY run_date = max(run_date) OVER (PARTITION BY make, body_type, year_month)
), delivered AS (
    SELECT make, body_type, year_month, sum(units_sold)::BIGINT AS delivered_units
    FROM ({USABLE_DELIVERIES})
    GROUP BY ALL
)
SELECT *, CASE WHEN delivered_units > expected_units THEN 'over' ELSE 'under' END AS alert
FROM delivered
JOIN expected USING (make, body_type, year_month)
WHERE expected_units > 0 AND delivered_units NOT BETWEEN expected_units / 2 AND expected_units * 2
"""

CLOSING_TOTALS = f"""
SELECT make, body_type, year_month,
       coalesce(sum(units_sold) FILTER (on_time), 0)::BIGINT AS closed_units,
       count(*) FILTER (on_time) AS closed_deliveries,
       coalesce(sum(units_sold) FILTER (NOT on_time), 0)::BIGINT AS late_units,
       count(*) FILTER (NOT on_time) AS late_deliveries
FROM (
    SELECT *, reported_at < year_month + INTERVAL 1 MONTH + INTERVAL 10 DAY AS on_time
    FROM ({USABLE_DELIVERIES})
)
WHERE body_type IS NOT NULL
GROUP BY make, body_type, year_month
"""
