"""DuckDB SQL reference queries for the ingestion jobs."""

from salescast.plans.cleaning_sql import PARSED_ROWS

_PROFILED_COLUMNS = {
    "raw_sales": "make body_type year_month units_sold model_name province remark loaded_at",
    "make_translations": "make make_english",
}

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.title()}' AS column_name, count(*) AS row_count,
               {len(columns.split())} AS column_count, count(*) - count({column}) AS null_count
        FROM {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

NULL_PROFILE = f"""
SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name))::INT
          AS null_rank
FROM ({_NULL_COUNTS})
"""

ROWS_PER_MAKE = """
SELECT 'raw_sales' AS table_name, make, count(*) AS row_count FROM raw_sales GROUP BY make
UNION ALL
SELECT 'make_translations', make, count(*) FROM make_translations GROUP BY make
"""

VALUE_PATTERNS = """
WITH cells AS (
    SELECT 'year_month' AS column_name, year_month AS value FROM raw_sales
    UNION ALL
    SELECT 'units_sold', units_sold FROM raw_sales
)
SELECT column_name,
       regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM raw_sales) AS share,
       count(DISTINCT value) AS distinct_values,
       min(value) AS example
FROM cells
GROUP BY 1, 2
"""

ARRIVAL_CURVES = f"""
WITH lags AS (
    SELECT month AS year_month, date_diff('month', month, date_trunc('month', loaded_at))::INT
           AS lag_months, count(*) AS row_count
    FROM ({PARSED_ROWS})
    WHERE month IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(row_count) OVER (PARTITION BY year_month ORDER BY lag_months)
          / sum(row_count) OVER (PARTITION BY year_month) AS cumulative_share
FROM lags
"""
