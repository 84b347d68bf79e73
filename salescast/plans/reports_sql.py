"""DuckDB SQL equivalents of the reporting jobs."""

from salescast.plans.cleaning_sql import CLEAN_FIGURES
from salescast.plans.preparation_sql import MONTHLY_TOTALS

# Use integer arithmetic so that exact halves round away from zero.
GROWTH_PCT = """
sign(monthly_units - prev_units)
* ((20000 * abs(monthly_units::HUGEINT - prev_units) + prev_units) // nullif(2 * prev_units, 0)) / 100
"""

TOP_MAKES = f"""
SELECT (row_number() OVER (ORDER BY sum(units_sold) DESC, make))::INT AS place, make,
       sum(units_sold)::BIGINT AS total_sales
FROM ({CLEAN_FIGURES})
GROUP BY make
QUALIFY place <= 10
"""

MONTHLY_TREND = """
SELECT strftime(year_month, '%Y-%m') AS ym, sum(units_sold)::BIGINT AS total_units
FROM sales_history
GROUP BY year_month
"""

MONTHLY_GROWTH = f"""
SELECT make, strftime(year_month, '%Y-%m') AS ym, sum(units_sold)::BIGINT AS monthly_units,
       lag(monthly_units) OVER (PARTITION BY make ORDER BY year_month NULLS FIRST) AS prev_units,
       {GROWTH_PCT} AS growth_pct
FROM sales_history
GROUP BY make, year_month
QUALIFY prev_units IS NOT NULL
"""

INSIGHTS = f"""
WITH trend AS (SELECT ym, total_units AS units FROM ({MONTHLY_TREND})),
lists AS (
    SELECT 'top_makes' AS report, make, sum(units_sold)::BIGINT AS units,
           row_number() OVER (ORDER BY units DESC, make) AS place
    FROM sales_history GROUP BY make QUALIFY place <= 10
    UNION ALL BY NAME
    SELECT 'first_months' AS report, *, row_number() OVER (ORDER BY ym NULLS FIRST) AS place
    FROM trend QUALIFY place <= 12
    UNION ALL BY NAME
    SELECT 'last_months' AS report, *, row_number() OVER (ORDER BY ym NULLS FIRST) AS place
    FROM (SELECT * FROM trend ORDER BY ym DESC NULLS LAST LIMIT 12)
    UNION ALL BY NAME
    SELECT 'top_growth' AS report, make, ym, monthly_units AS units, prev_units, growth_pct,
           row_number() OVER (ORDER BY growth_pct DESC, make, ym) AS place
    FROM ({MONTHLY_GROWTH}) WHERE prev_units <> 0 QUALIFY place <= 10
)
SELECT report, place::INT AS place, make, ym, units, prev_units, growth_pct FROM lists
"""

YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT make, year_month, t, sum(units_sold)::BIGINT AS units FROM ({MONTHLY_TOTALS}) GROUP BY ALL
)
SELECT own.make, own.year_month, own.units,
       max(past.units) FILTER (past.t = own.t - 12) AS prior_year_units,
       100 * (own.units - prior_year_units) / nullif(prior_year_units, 0) AS growth_pct,
       (sum(past.units) FILTER (year(past.year_month) = year(own.year_month)))::BIGINT AS ytd_units,
       (sum(past.units) FILTER (past.t > own.t - 12))::BIGINT AS trailing_units
FROM months own
JOIN months past ON own.make = past.make AND own.t - past.t BETWEEN 0 AND 12
GROUP BY own.make, own.year_month, own.units
"""

MARKET_SHARES = f"""
WITH shares AS (
    SELECT body_type, year_month, make, units_sold AS units,
           units / nullif(sum(units) OVER segment, 0) AS share,
           rank() OVER (segment ORDER BY units DESC) AS share_rank
    FROM ({MONTHLY_TOTALS})
    WINDOW segment AS (PARTITION BY body_type, year_month)
)
SELECT *, sum(share * share) OVER (PARTITION BY body_type, year_month) AS concentration FROM shares
"""

SUBTOTALS = """
SELECT grouping(make, body_type, year)::INT AS rolled_up, make, body_type, year,
       sum(units_sold)::BIGINT AS total_units, count(*) AS row_count,
       count(DISTINCT series) AS series_count
FROM (SELECT *, year(year_month)::INT AS year, (make, body_type) AS series FROM sales_history)
GROUP BY CUBE (make, body_type, year)
HAVING count(*) > 0
"""

VOLUME_CLASSES = """
WITH ranked AS (
    SELECT make, sum(units_sold) AS total_sales,
           row_number() OVER (ORDER BY total_sales DESC, make) AS place,
           sum(total_sales) OVER (ORDER BY total_sales DESC, make) AS so_far,
           sum(total_sales) OVER () AS market
    FROM sales_history
    GROUP BY make
)
SELECT make, total_sales::BIGINT AS total_sales, place, so_far / nullif(market, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - total_sales) < 80 * market THEN 'A'
            WHEN 100 * (so_far - total_sales) < 95 * market THEN 'B'
            ELSE 'C' END AS volume_class
FROM ranked
"""

LAUNCH_COHORTS = f"""
WITH months AS ({MONTHLY_TOTALS}),
launches AS (
    SELECT make, body_type, min(t) AS launch, year(min(year_month))::INT AS launch_year
    FROM months
    GROUP BY make, body_type
    HAVING launch > (SELECT min(t) FROM months)
), selling AS (
    SELECT launch_year, (t - launch)::INT AS age_months, count(*) AS selling_series,
           sum(units_sold)::BIGINT AS total_units, median(units_sold) AS median_units
    FROM months
    JOIN launches USING (make, body_type)
    GROUP BY 1, 2
)
SELECT launch_year, age_months, selling_series, count(*) AS observable_series,
       selling_series / count(*) AS selling_share, total_units, median_units
FROM selling
JOIN launches USING (launch_year)
WHERE launch + age_months <= (SELECT max(t) FROM months)
GROUP BY launch_year, age_months, selling_series, total_units, median_units
"""

MARKET_INDEX = f"""
WITH RECURSIVE logs AS (SELECT *, ln(units_sold) AS y FROM ({MONTHLY_TOTALS}) WHERE units_sold > 0),
effects (step, year_month, series_count, effect) AS (
    SELECT 0, year_month, count(*), 0::DOUBLE FROM logs GROUP BY year_month
    UNION ALL
    SELECT step + 1, year_month, count(*), avg(y - series_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY make, body_type) AS series_effect
        FROM logs
        JOIN effects USING (year_month)
        WHERE step < 20
    )
    GROUP BY step, year_month
)
SELECT year_month, series_count,
       100 * exp(effect - first(effect) OVER (ORDER BY year_month)) AS market_index
FROM effects
WHERE step = 20
"""
