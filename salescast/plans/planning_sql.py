"""DuckDB SQL equivalents of the planning jobs that do not require a model."""

from salescast.plans.cleaning_sql import CLEAN_FIGURES

_DELIVERIES = """
SELECT DISTINCT delivery_id, dealer_id, make, body_type, units_sold,
       date_trunc('month', delivered_at)::DATE AS year_month
FROM dealer_deliveries
WHERE make IS NOT NULL AND body_type IS NOT NULL AND delivered_at IS NOT NULL AND units_sold IS NOT NULL
"""

SOURCE_GAPS = f"""
WITH reported AS (
    SELECT make, body_type, year_month, sum(units_sold)::BIGINT AS reported_units FROM ({CLEAN_FIGURES}) GROUP BY ALL
), delivered AS (
    SELECT make, body_type, year_month, sum(units_sold)::BIGINT AS delivered_units FROM ({_DELIVERIES}) GROUP BY ALL
)
SELECT *, coalesce(reported_units, 0) - coalesce(delivered_units, 0) AS gap_units,
       CASE WHEN delivered_units IS NULL THEN 'sales_only'
            WHEN reported_units IS NULL THEN 'deliveries_only'
            WHEN 10 * abs(gap_units::HUGEINT) <= reported_units THEN 'agrees'
            ELSE 'differs' END AS status
FROM reported FULL JOIN delivered USING (make, body_type, year_month)
WHERE year_month IN (SELECT year_month FROM reported INTERSECT SELECT year_month FROM delivered)
"""

DEALER_ALLOCATIONS = f"""
WITH targets AS (
    SELECT run_date, make, body_type, year_month, greatest(round(avg(predicted_units_sold)), 0)::BIGINT AS target_units
    FROM forecast_archive
    WHERE split = 'Test' AND predicted_units_sold IS NOT NULL
    GROUP BY ALL
), claims AS (
    SELECT targets.*, dealer_id, sum(units_sold) AS dealer_units
    FROM targets JOIN ({_DELIVERIES}) delivery USING (make, body_type)
    WHERE dealer_id IS NOT NULL AND date_diff('month', delivery.year_month, targets.year_month) BETWEEN 1 AND 12
    GROUP BY ALL
    HAVING sum(units_sold) > 0
), quotas AS (
    SELECT *, target_units * dealer_units // sum(dealer_units) OVER target AS whole,
           target_units * dealer_units % sum(dealer_units) OVER target AS remainder
    FROM claims
    WINDOW target AS (PARTITION BY run_date, make, body_type, year_month)
)
SELECT run_date, make, body_type, year_month, dealer_id, target_units, dealer_units::BIGINT AS dealer_units,
       coalesce(
           whole + (row_number() OVER (shared ORDER BY remainder DESC, dealer_id)
                    <= target_units - sum(whole) OVER shared)::INT,
           target_units
       )::BIGINT AS allocated_units
FROM targets LEFT JOIN quotas USING (run_date, make, body_type, year_month, target_units)
WINDOW shared AS (PARTITION BY run_date, make, body_type, year_month)
"""
