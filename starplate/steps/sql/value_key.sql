-- uses: silver_chicago
SELECT inspection_id, violation_code, source_file_name, sha256(violation_code) AS violation_key FROM silver_chicago
