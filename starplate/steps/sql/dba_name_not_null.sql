-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name, dba_name
FROM prefer_cleaned WHERE dba_name IS NOT NULL
