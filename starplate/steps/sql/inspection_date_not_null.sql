-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name, inspection_date
FROM prefer_cleaned WHERE inspection_date IS NOT NULL
