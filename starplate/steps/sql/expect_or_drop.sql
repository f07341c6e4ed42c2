-- uses: prefer_cleaned
SELECT inspection_id, violation_code, source_file_name FROM prefer_cleaned
WHERE valid_zip = 'Valid' AND COLUMNS('^(dba_name|inspection_date|inspection_type|zip|results)$') IS NOT NULL
