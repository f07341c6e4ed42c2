-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name, inspection_type
FROM prefer_cleaned WHERE inspection_type IS NOT NULL
