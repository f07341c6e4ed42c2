-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name, results
FROM prefer_cleaned WHERE results IS NOT NULL
