SELECT restaurant_name, inspection_date, source_file_name, zip_code AS zip
FROM dallas_inspections WHERE zip_code IS NOT NULL
