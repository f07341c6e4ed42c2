-- uses: silver_chicago
SELECT inspection_id, violation_code, source_file_name FROM silver_chicago WHERE violation_code IS NOT NULL
