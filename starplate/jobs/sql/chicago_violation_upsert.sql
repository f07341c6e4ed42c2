-- uses: chicago_current_deliveries
SELECT inspection_id, violation_code, violation_description, severity_level,
    count(*) OVER (PARTITION BY inspection_id, violation_code) AS citation_count
FROM chicago_current_deliveries WHERE violation_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inspection_id,
violation_code ORDER BY violation_description DESC NULLS LAST) = 1
