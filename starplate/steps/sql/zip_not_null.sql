-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name, zip
FROM prefer_cleaned WHERE zip IS NOT NULL
