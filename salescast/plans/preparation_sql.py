"""DuckDB SQL equivalents of the preparation jobs."""

MONTHLY_TOTALS = """
SELECT make, body_type, year_month, year(year_month) * 12 + month(year_month) AS t,
       sum(units_sold)::BIGINT AS units_sold
FROM sales_history
WHERE year_month IS NOT NULL
GROUP BY make, body_type, year_month
"""

FEATURE_TABLE = """
SELECT *, year(year_month)::INT AS year, month(year_month)::INT AS month,
       date_diff('month', min(year_month) OVER (), year_month)::INT AS month_since_start
FROM sales_history
"""

SERIES_GROUPS = """
SELECT make, body_type, count(DISTINCT year_month) AS months, count(*) AS row_count,
       row_number() OVER (ORDER BY months DESC, row_count DESC, make, body_type) AS length_rank
FROM sales_history
GROUP BY make, body_type
HAVING months >= 16
"""

TIME_SPLIT = """
WITH placed AS (
    SELECT *, dense_rank() OVER (series ORDER BY year_month) AS place,
           count(DISTINCT year_month) OVER series AS months,
           min(year_month) OVER series AS first_month
    FROM sales_history
    WHERE year_month IS NOT NULL
    WINDOW series AS (PARTITION BY make, body_type)
)
SELECT make, body_type, year_month, units_sold,
       year(year_month)::INT AS year, month(year_month)::INT AS month,
       date_diff('month', first_month, year_month)::INT AS month_since_start,
       CASE WHEN place <= months * 8 // 10 THEN 'Train'
            WHEN place <= months * 9 // 10 THEN 'Validation'
            ELSE 'Test' END AS split
FROM placed
WHERE months >= 16
"""

ONE_HOT_POSITIONS = f"""
WITH trained AS ({SERIES_GROUPS}),
makes AS (
    SELECT make, row_number() OVER (ORDER BY make) - 1 AS make_position FROM trained GROUP BY make
), body_types AS (
    SELECT body_type, (SELECT count(*) FROM makes) + row_number() OVER (ORDER BY body_type) - 1
           AS body_type_position
    FROM trained
    GROUP BY body_type
)
SELECT make, body_type, year_month, units_sold,
       (SELECT count(*) FROM makes) + (SELECT count(*) FROM body_types) + 3 AS vector_size,
       make_position, body_type_position,
       year(year_month)::INT AS year, month(year_month)::INT AS month,
       date_diff('month', min(year_month) OVER (PARTITION BY make, body_type), year_month)::INT
       AS month_since_start
FROM sales_history
LEFT JOIN makes USING (make)
LEFT JOIN body_types USING (body_type)
WHERE year_month IS NOT NULL
"""

LAG_FEATURES = f"""
WITH months AS ({MONTHLY_TOTALS})
SELECT own.make, own.body_type, own.year_month, own.units_sold,
       max(past.units_sold) FILTER (past.t = own.t - 1) AS lag_1,
       max(past.units_sold) FILTER (past.t = own.t - 3) AS lag_3,
       max(past.units_sold) FILTER (past.t = own.t - 12) AS lag_12,
       count(past.t)::INT AS months_12,
       avg(past.units_sold) AS mean_12,
       stddev_samp(past.units_sold) AS stddev_12
FROM months own
LEFT JOIN months past
  ON own.make = past.make AND own.body_type = past.body_type AND own.t - past.t BETWEEN 1 AND 12
GROUP BY 1, 2, 3, 4
"""

USABLE_DELIVERIES = """
SELECT DISTINCT *, date_trunc('month', delivered_at)::DATE AS year_month
FROM dealer_deliveries
WHERE make IS NOT NULL AND delivered_at IS NOT NULL AND units_sold IS NOT NULL
"""

MONTHLY_DELIVERIES = f"""
SELECT make, body_type, year_month, sum(units_sold)::BIGINT AS units_sold, count(*) AS deliveries,
       count(DISTINCT dealer_id) AS dealers
FROM ({USABLE_DELIVERIES})
WHERE body_type IS NOT NULL
GROUP BY make, body_type, year_month
HAVING sum(units_sold) > 0
"""

HISTORY_LOOKUPS = """
SELECT 'series' AS lookup, *
FROM sales_history
SEMI JOIN (
    SELECT make, body_type FROM sales_history
    GROUP BY make, body_type ORDER BY sum(units_sold) DESC, make, body_type LIMIT 1
) USING (make, body_type)
UNION ALL
SELECT 'body_type', *
FROM sales_history
WHERE body_type = (
    SELECT body_type FROM sales_history GROUP BY body_type ORDER BY count(*), body_type LIMIT 1
)
UNION ALL
SELECT 'month', * FROM sales_history WHERE year_month = (SELECT max(year_month) FROM sales_history)
"""
