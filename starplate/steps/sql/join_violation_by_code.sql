-- uses: dim_chicago_violation
SELECT inspection_id, violation_code, source_file_name, violation_key, severity_level
FROM silver_chicago JOIN dim_chicago_violation USING (violation_code)
