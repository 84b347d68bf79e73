"""DuckDB SQL reference queries for the lookup maintenance jobs."""

_RAW_NAMES = """
SELECT trim(make, ' ') AS name, count(*) AS raw_rows FROM raw_sales WHERE name <> '' GROUP BY 1
"""

_LINKS = """
SELECT trim(make, ' ') AS name, trim(make_english, ' ') AS other
FROM make_translations
WHERE name <> '' AND other <> ''
"""

COVERAGE = f"""
WITH entries AS (
    SELECT trim(make, ' ') AS name, count(*) AS lookup_rows, min(make_english) AS english,
           count(DISTINCT make_english) AS translations
    FROM make_translations
    WHERE name <> ''
    GROUP BY 1
)
SELECT name AS source_make, coalesce(english, name) AS make,
       coalesce(sold.raw_rows, 0) AS raw_rows, coalesce(entries.lookup_rows, 0) AS lookup_rows,
       CASE WHEN sold.raw_rows IS NULL THEN 'unused'
            WHEN entries.lookup_rows IS NULL THEN 'missing'
            WHEN translations = 0 THEN 'blank'
            WHEN translations > 1 THEN 'conflict'
            ELSE 'translated' END AS status,
       count(sold.raw_rows) OVER (PARTITION BY coalesce(english, name)) AS merged_names
FROM ({_RAW_NAMES}) sold
FULL JOIN entries USING (name)
"""

FINAL_NAMES = f"""
WITH RECURSIVE successors AS (SELECT name, min(other) AS other FROM ({_LINKS}) GROUP BY name),
walk (source_make, reached, visited) AS (
    SELECT name, name, [name] FROM successors
    UNION ALL
    SELECT source_make, other, list_append(visited, other)
    FROM walk
    JOIN successors ON reached = name
    WHERE NOT list_contains(visited, other)
), ends AS (
    SELECT source_make, reached AS final_make, (len(visited) - 1)::INT AS hops
    FROM walk
    WHERE reached NOT IN (SELECT name FROM successors WHERE name <> other)
)
SELECT name AS source_make, final_make, hops, final_make IS NULL AS loops
FROM successors
LEFT JOIN ends ON name = source_make
"""

ALIAS_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT trim(spelling, ' ') AS name
    FROM (
        SELECT make AS spelling FROM raw_sales
        UNION SELECT make FROM make_translations
        UNION SELECT make_english FROM make_translations
    )
    WHERE name <> ''
), links AS (
    SELECT name, other FROM ({_LINKS}) UNION SELECT other, name FROM ({_LINKS})
), reach (name, reached) AS (
    SELECT name, name FROM names
    UNION
    SELECT reach.name, other FROM reach JOIN links ON reached = links.name
)
SELECT name, group_name, count(*) OVER members AS group_size,
       coalesce(sum(raw_rows) OVER members, 0)::BIGINT AS group_raw_rows
FROM (SELECT name, min(reached) AS group_name FROM reach GROUP BY name)
LEFT JOIN ({_RAW_NAMES}) USING (name)
WINDOW members AS (PARTITION BY group_name)
"""
