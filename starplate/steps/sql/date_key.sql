-- uses: chicago_keyed_rows
SELECT inspection_id, violation_code, source_file_name, inspection_date, date_key FROM chicago_keyed_rows
