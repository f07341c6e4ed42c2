-- uses: dim_dallas_inspection_type
SELECT restaurant_name, inspection_date, source_file_name, inspection_type_sk
FROM silver_dallas JOIN dim_dallas_inspection_type ON inspection_type = inspection_type_name
