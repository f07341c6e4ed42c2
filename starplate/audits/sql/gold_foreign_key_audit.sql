-- uses: dim_chicago_date, dim_dallas_date, dim_dallas_violation
-- uses: fact_chicago_inspection_violation, fact_dallas_inspection_violation
WITH facts AS (
    SELECT 'chicago' AS city, * FROM fact_chicago_inspection
    UNION ALL BY NAME SELECT 'dallas' AS city, * FROM fact_dallas_inspection
), bridges AS (
    SELECT 'chicago' AS city, * FROM fact_chicago_inspection_violation
    UNION ALL BY NAME SELECT 'dallas' AS city, * FROM fact_dallas_inspection_violation
), children(city, key_column, k) AS (
    SELECT city, 'restaurant_key', restaurant_key FROM facts
    UNION ALL SELECT city, 'date_key', date_key::VARCHAR FROM facts
    UNION ALL SELECT city, 'inspection_type_sk', inspection_type_sk::VARCHAR FROM facts
    UNION ALL SELECT city, 'inspection_fact_key', inspection_fact_key FROM bridges
    UNION ALL SELECT city, 'violation_key', violation_key FROM bridges
), parents(city, key_column, k) AS (
    SELECT city, 'inspection_fact_key', inspection_fact_key FROM facts
    UNION SELECT 'chicago', 'restaurant_key', restaurant_key FROM dim_chicago_restaurant
    UNION SELECT 'dallas', 'restaurant_key', restaurant_key FROM dim_dallas_restaurant
    UNION SELECT 'chicago', 'date_key', date_key::VARCHAR FROM dim_chicago_date
    UNION SELECT 'dallas', 'date_key', date_key::VARCHAR FROM dim_dallas_date
    UNION SELECT 'chicago', 'inspection_type_sk', inspection_type_sk::VARCHAR FROM dim_chicago_inspection_type
    UNION SELECT 'dallas', 'inspection_type_sk', inspection_type_sk::VARCHAR FROM dim_dallas_inspection_type
    UNION SELECT 'chicago', 'violation_key', violation_key FROM dim_chicago_violation
    UNION SELECT 'dallas', 'violation_key', violation_key FROM dim_dallas_violation
), findings(city, key_column, finding) AS (
    SELECT city, key_column, 'row' FROM children
    UNION ALL SELECT city, key_column, 'orphan' FROM children ANTI JOIN parents USING (city, key_column, k)
    UNION ALL SELECT city, key_column, 'unused' FROM parents ANTI JOIN children USING (city, key_column, k)
        WHERE k IS NOT NULL
), foreign_keys AS (
    SELECT unnest(['chicago', 'dallas']) AS city, * FROM (
        VALUES ('fact_{}_inspection', 'restaurant_key', 'dim_{}_restaurant'),
            ('fact_{}_inspection', 'date_key', 'dim_{}_date'),
            ('fact_{}_inspection', 'inspection_type_sk', 'dim_{}_inspection_type'),
            ('fact_{}_inspection_violation', 'inspection_fact_key', 'fact_{}_inspection'),
            ('fact_{}_inspection_violation', 'violation_key', 'dim_{}_violation')
    ) AS t(child, key_column, parent)
)
SELECT format(child, city) AS table_name, key_column, format(parent, city) AS parent_table,
    count(*) FILTER (finding = 'row') AS row_count, count(*) FILTER (finding = 'orphan') AS orphan_rows,
    count(*) FILTER (finding = 'unused') AS unused_parent_keys
FROM foreign_keys LEFT JOIN findings USING (city, key_column) GROUP BY ALL
