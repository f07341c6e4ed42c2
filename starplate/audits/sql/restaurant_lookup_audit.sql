-- uses: restaurant_sightings, fact_chicago_inspection, fact_dallas_inspection
-- Adding 0 turns -0.0 into 0.0, which is the same coordinate.
WITH cells AS (
    SELECT 'chicago' AS feed, * FROM (
        SELECT COLUMNS(* EXCLUDE (latitude, longitude))::VARCHAR, (COLUMNS('itude$') + 0)::VARCHAR
        FROM dim_chicago_restaurant
    ) UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (restaurant_key))))
    UNION ALL
    SELECT 'dallas', * FROM (
        SELECT COLUMNS(* EXCLUDE (latitude, longitude))::VARCHAR, (COLUMNS('itude$') + 0)::VARCHAR
        FROM dim_dallas_restaurant
    ) UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (restaurant_key))))
), attributes AS (
    SELECT feed, restaurant_key, attribute, count(*) AS n,
        count(DISTINCT [cell]) > 1 AS varies FROM cells GROUP BY 1, 2, 3
), members AS (
    SELECT feed, restaurant_key, max(n) AS dimension_rows,
        ifnull(list(attribute ORDER BY attribute) FILTER (varies), []) AS varying_columns
    FROM attributes GROUP BY 1, 2
), counts AS (
    SELECT feed, restaurant_key, count(*) FILTER (NOT is_fact) AS silver_rows, count(*) FILTER (is_fact) AS fact_rows
    FROM (
        SELECT feed, restaurant_key, false AS is_fact FROM restaurant_sightings
        UNION ALL SELECT 'chicago', restaurant_key, true FROM fact_chicago_inspection
        UNION ALL SELECT 'dallas', restaurant_key, true FROM fact_dallas_inspection
    ) GROUP BY 1, 2
)
SELECT feed, restaurant_key, dimension_rows, silver_rows, fact_rows,
    if(fact_rows > silver_rows, 'multiplied', 'lost') AS effect, varying_columns
FROM members JOIN counts USING (feed, restaurant_key) WHERE fact_rows != silver_rows
