-- uses: chicago_keyed_rows
SELECT inspection_id, violation_code, source_file_name, restaurant_key FROM chicago_keyed_rows
