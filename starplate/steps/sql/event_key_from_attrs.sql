-- uses: dallas_keyed_rows
SELECT restaurant_name, inspection_date, source_file_name, inspection_fact_key FROM dallas_keyed_rows
