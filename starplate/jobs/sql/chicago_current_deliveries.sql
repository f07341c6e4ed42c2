-- uses: chicago_keyed_rows
SELECT * FROM chicago_keyed_rows WHERE inspection_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY inspection_id ORDER BY load_dt DESC, source_file_path DESC) = 1
