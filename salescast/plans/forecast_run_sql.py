"""DuckDB reference query for the output counts of a complete pipeline run."""

from salescast.plans.cleaning_sql import CLEAN_FIGURES, MAKE_DIMENSION

OUTPUT_COUNTS = f"""
WITH clean AS ({CLEAN_FIGURES}),
modelled AS (
    SELECT make, body_type FROM clean GROUP BY ALL HAVING count(DISTINCT year_month) >= 16
), counts (output_name, row_count, total_units) AS (
    SELECT 'raw', count(*), NULL FROM raw_sales
    UNION ALL SELECT 'translations', count(*), NULL FROM make_translations
    UNION ALL SELECT 'makes', count(*), NULL FROM ({MAKE_DIMENSION})
    UNION ALL SELECT unnest(['clean', 'features']), count(*), sum(units_sold) FROM clean
    UNION ALL SELECT unnest(['groups', 'scores']), count(*), NULL FROM modelled
    UNION ALL
    SELECT 'predictions', count(*), sum(units_sold)
    FROM clean SEMI JOIN modelled USING (make, body_type)
    WHERE year_month IS NOT NULL
)
SELECT output_name, row_count, total_units::BIGINT AS total_units FROM counts
"""
