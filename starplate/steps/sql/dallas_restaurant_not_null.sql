SELECT restaurant_name, inspection_date, source_file_name
FROM dallas_inspections WHERE restaurant_name IS NOT NULL
