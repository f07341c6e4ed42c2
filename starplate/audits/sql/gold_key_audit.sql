-- uses: dim_chicago_date, dim_dallas_date, dim_dallas_violation
-- uses: fact_chicago_inspection_violation, fact_dallas_inspection_violation
WITH gold(table_name, key_column, keys) AS (
    SELECT 'dim_chicago_date', 'date_key', list(date_key::VARCHAR) FROM dim_chicago_date
    UNION ALL SELECT 'dim_dallas_date', 'date_key', list(date_key::VARCHAR) FROM dim_dallas_date
    UNION ALL SELECT 'dim_chicago_inspection_type', 'inspection_type_sk', list(inspection_type_sk::VARCHAR)
        FROM dim_chicago_inspection_type
    UNION ALL SELECT 'dim_dallas_inspection_type', 'inspection_type_sk', list(inspection_type_sk::VARCHAR)
        FROM dim_dallas_inspection_type
    UNION ALL SELECT 'dim_chicago_restaurant', 'restaurant_key', list(restaurant_key) FROM dim_chicago_restaurant
    UNION ALL SELECT 'dim_dallas_restaurant', 'restaurant_key', list(restaurant_key) FROM dim_dallas_restaurant
    UNION ALL SELECT 'dim_chicago_violation', 'violation_key', list(violation_key) FROM dim_chicago_violation
    UNION ALL SELECT 'dim_dallas_violation', 'violation_key', list(violation_key) FROM dim_dallas_violation
    UNION ALL SELECT 'fact_chicago_inspection', 'inspection_fact_key', list(inspection_fact_key)
        FROM fact_chicago_inspection
    UNION ALL SELECT 'fact_dallas_inspection', 'inspection_fact_key', list(inspection_fact_key)
        FROM fact_dallas_inspection
    UNION ALL SELECT 'fact_chicago_inspection_violation', 'inspection_violation_key', list(inspection_violation_key)
        FROM fact_chicago_inspection_violation
    UNION ALL SELECT 'fact_dallas_inspection_violation', 'inspection_violation_key', list(inspection_violation_key)
        FROM fact_dallas_inspection_violation
), per_key AS (
    SELECT table_name, k, count(*) AS n FROM (SELECT table_name, unnest(keys) AS k FROM gold) GROUP BY table_name, k
)
SELECT table_name, key_column, ifnull(sum(n), 0)::BIGINT AS row_count,
    ifnull(max(n) FILTER (k IS NULL), 0) AS null_key_rows, count(k) AS distinct_keys,
    count(k) FILTER (n > 1) AS repeated_keys, ifnull(max(n) FILTER (k IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT table_name, key_column FROM gold) LEFT JOIN per_key USING (table_name) GROUP BY table_name, key_column
