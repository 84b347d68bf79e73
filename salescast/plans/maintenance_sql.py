"""DuckDB SQL reference queries for the output tables of the maintenance jobs."""

from salescast.plans.cleaning_sql import CLEAN_FIGURES, DEDUPLICATED_TRANSLATIONS

# Merging loads incrementally produces the same result as a full refresh.
LOADED_FIGURES = CLEAN_FIGURES

MERGED_HISTORY = f"""
WITH clean AS (
    SELECT make, body_type, year_month, units_sold FROM ({CLEAN_FIGURES}) WHERE year_month IS NOT NULL
)
SELECT make, body_type, year_month, units_sold, 'kept' AS origin
FROM sales_history ANTI JOIN clean USING (make, body_type, year_month)
UNION ALL
SELECT *, 'replaced' FROM clean SEMI JOIN sales_history USING (make, body_type, year_month)
UNION ALL
SELECT *, 'inserted' FROM clean ANTI JOIN sales_history USING (make, body_type, year_month)
"""

_VALID_CHANGES = """
SELECT DISTINCT make, body_type, year_month, correction_id, issued_at,
       change_type = 'delete' AS deleted,
       CASE WHEN change_type = 'upsert' THEN units_sold END AS units_sold
FROM sales_corrections
WHERE make IS NOT NULL AND body_type IS NOT NULL AND year_month IS NOT NULL
  AND (change_type = 'delete' OR change_type = 'upsert' AND sales_corrections.units_sold >= 1)
"""

LATEST_CHANGES = f"""
SELECT *
FROM ({_VALID_CHANGES})
QUALIFY row_number() OVER (
    PARTITION BY make, body_type, year_month ORDER BY issued_at DESC, correction_id DESC
) = 1
"""

CORRECTED_HISTORY = f"""
WITH latest AS ({LATEST_CHANGES})
SELECT make, body_type, year_month, units_sold, correction_id FROM latest WHERE NOT deleted
UNION ALL
SELECT make, body_type, year_month, units_sold, NULL
FROM sales_history ANTI JOIN latest USING (make, body_type, year_month)
"""

FIGURE_VERSIONS = f"""
WITH changes AS ({_VALID_CHANGES}),
versions AS (
    SELECT make, body_type, year_month,
           (row_number() OVER (
               PARTITION BY make, body_type, year_month ORDER BY issued_at, correction_id
           ))::INT AS version,
           correction_id, units_sold, issued_at AS valid_from
    FROM changes
    UNION ALL
    SELECT make, body_type, year_month, 0, NULL, sum(units_sold)::BIGINT, NULL
    FROM sales_history SEMI JOIN changes USING (make, body_type, year_month)
    GROUP BY make, body_type, year_month
)
SELECT *, lead(valid_from) OVER (PARTITION BY make, body_type, year_month ORDER BY version)
          AS valid_to
FROM versions
"""

CORRECTION_IMPACT = f"""
WITH steps AS (
    SELECT *, coalesce(units_sold, 0) - coalesce(lag(units_sold) OVER figure, 0) AS step
    FROM ({FIGURE_VERSIONS})
    WINDOW figure AS (PARTITION BY make, body_type, year_month ORDER BY version)
)
SELECT make, date_trunc('month', valid_from)::DATE AS issue_month, count(*) AS corrections,
       sum(step)::BIGINT AS net_units,
       (sum(net_units) OVER (PARTITION BY make ORDER BY issue_month))::BIGINT AS cumulative_units
FROM steps
WHERE version > 0
GROUP BY make, issue_month
"""

STABLE_IDS = f"""
WITH incoming AS (
    SELECT coalesce(make_english, source_make) AS make
    FROM (SELECT DISTINCT trim(make, ' ') AS source_make FROM raw_sales)
    LEFT JOIN ({DEDUPLICATED_TRANSLATIONS}) USING (source_make)
    WHERE source_make <> ''
)
SELECT make, min(make_id) AS make_id, false AS is_new FROM sales_history GROUP BY make
UNION ALL
SELECT make,
       (SELECT coalesce(max(make_id), 0) FROM sales_history) + row_number() OVER (ORDER BY make),
       true
FROM (SELECT make FROM incoming EXCEPT SELECT make FROM sales_history)
"""
