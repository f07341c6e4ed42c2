-- uses: fact_chicago_inspection, dim_chicago_violation
SELECT sha256(inspection_fact_key || '||' || violation_key) AS inspection_violation_key,
    inspection_fact_key, violation_key, violation_code, silver_chicago.violation_description
FROM silver_chicago
JOIN fact_chicago_inspection USING (inspection_id)
JOIN dim_chicago_violation USING (violation_code)
