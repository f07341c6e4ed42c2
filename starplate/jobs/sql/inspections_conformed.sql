-- uses: chicago_inspection_upsert, chicago_violation_upsert, dallas_inspection_upsert
SELECT 'chicago' AS feed, inspection_id::VARCHAR AS inspection_ref, restaurant_key, dba_name AS restaurant_name,
    zip::VARCHAR AS zip, inspection_date, inspection_type, score, violation_count,
    inspection_id IN (SELECT inspection_id FROM chicago_violation_upsert WHERE severity_level = 'Critical')
        AS has_critical
FROM chicago_inspection_upsert
UNION ALL
SELECT 'dallas', inspection_fact_key, restaurant_key, restaurant_name, zip, inspection_date, inspection_type,
    inspection_score, violation_count, has_critical
FROM dallas_inspection_upsert
