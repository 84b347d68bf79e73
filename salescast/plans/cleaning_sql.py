"""DuckDB reference queries for the cleaning jobs."""

PARSED_ROWS = r"""
SELECT *,
       trim(make, ' ') AS source_make,
       trim(body_type, ' ') AS body,
       CASE WHEN length(year_month) >= 7 AND year_month[5] IN ('-', '/')
            THEN replace(year_month, '/', '-') ELSE year_month END AS period,
       CASE WHEN regexp_matches(year_month, '^[0-9]{4}[-/](0[1-9]|1[0-2])')
             AND year_month[1:4] <> '0000'
            THEN make_date(year_month[1:4]::INT, year_month[6:7]::INT, 1) END AS month,
       try_cast(regexp_extract(replace(units_sold, ',', ''), '^[ \t\n\v\f\r]*([+-]?[0-9]+)', 1)
                AS BIGINT) AS units
FROM raw_sales
"""

POSITIVE_ROWS = f"SELECT * FROM ({PARSED_ROWS}) WHERE source_make <> '' AND body <> '' AND units > 0"

DEDUPLICATED_TRANSLATIONS = """
SELECT trim(make, ' ') AS source_make, min(make_english) AS make_english
FROM make_translations
GROUP BY 1
"""

CLEAN_FIGURES = f"""
SELECT source_make, body AS body_type, period, coalesce(make_english, source_make) AS make,
       month AS year_month, units AS units_sold, loaded_at
FROM ({POSITIVE_ROWS})
LEFT JOIN ({DEDUPLICATED_TRANSLATIONS}) USING (source_make)
WHERE length(period) >= 7
QUALIFY row_number() OVER (PARTITION BY source_make, body, period ORDER BY units DESC, loaded_at) = 1
"""

MAKE_DIMENSION = """
SELECT row_number() OVER (ORDER BY make NULLS FIRST) AS make_id, make
FROM (
    SELECT DISTINCT coalesce(entry.make_english, sold.name) AS make
    FROM (SELECT DISTINCT trim(make, ' ') AS name FROM raw_sales) sold
    LEFT JOIN make_translations entry ON sold.name = trim(entry.make, ' ')
)
"""

CLEAN_SALES = f"""
SELECT make_id, make, body_type, year_month, units_sold
FROM ({CLEAN_FIGURES})
JOIN ({MAKE_DIMENSION}) USING (make)
"""

STAGE_COUNTS = f"""
WITH figures AS (SELECT DISTINCT source_make, body, period FROM ({POSITIVE_ROWS})),
counts (stage_no, stage, row_count) AS (
    SELECT 1, 'raw', count(*) FROM raw_sales
    UNION ALL
    SELECT 2, 'filtered', count(*) FROM ({PARSED_ROWS})
    WHERE source_make <> '' AND body <> '' AND units_sold IS NOT NULL
    UNION ALL SELECT 3, 'positive', count(*) FROM ({POSITIVE_ROWS})
    UNION ALL SELECT 4, 'deduplicated', count(*) FROM figures
    UNION ALL SELECT 5, 'clean', count(*) FROM figures WHERE length(period) >= 7
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS removed_rows
FROM counts
"""

REJECTED_ROWS = f"""
SELECT make, body_type, year_month, units_sold, loaded_at,
       CASE WHEN coalesce(source_make, '') = '' THEN 'missing_make'
            WHEN coalesce(body, '') = '' THEN 'missing_body_type'
            WHEN units_sold IS NULL THEN 'missing_units'
            WHEN units IS NULL THEN 'unreadable_units'
            WHEN units < 1 THEN 'non_positive_units'
            WHEN coalesce(length(year_month), 0) < 7 THEN 'short_period'
            WHEN month IS NULL THEN 'invalid_month' END AS reason
FROM ({PARSED_ROWS})
WHERE reason IS NOT NULL
"""

LARGEST_ROWS = f"""
SELECT source_make AS make, body AS body_type, period, units AS units_sold,
       model_name, province, loaded_at,
       count(*) OVER figure AS row_count,
       (sum(units) OVER figure - units)::BIGINT AS discarded_units
FROM ({POSITIVE_ROWS})
WINDOW figure AS (PARTITION BY source_make, body, period)
QUALIFY row_number() OVER (
    figure ORDER BY units DESC, model_name DESC NULLS LAST, province DESC NULLS LAST, loaded_at DESC
) = 1
"""

REPEATED_MONTHS = f"""
SELECT make, body_type, year_month, count(*) AS row_count,
       count(DISTINCT source_make) AS source_names, count(DISTINCT period) AS period_texts,
       sum(units_sold)::BIGINT AS total_units, max(units_sold) AS max_units
FROM ({CLEAN_FIGURES})
WHERE year_month IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

RESTATEMENTS = f"""
WITH figures AS (
    SELECT source_make, month, max(units) AS final_units,
           max(units) FILTER (loaded_at < month + INTERVAL 2 MONTH) AS first_units
    FROM ({POSITIVE_ROWS})
    WHERE month IS NOT NULL
    GROUP BY source_make, body, period, month
), totals AS (
    SELECT coalesce(make_english, source_make) AS make, month AS year_month,
           coalesce(sum(first_units), 0)::BIGINT AS first_units,
           sum(final_units)::BIGINT AS final_units
    FROM figures
    LEFT JOIN ({DEDUPLICATED_TRANSLATIONS}) USING (source_make)
    GROUP BY 1, 2
)
SELECT *, final_units - first_units AS added_units FROM totals WHERE final_units <> first_units
"""
