SELECT restaurant_name, inspection_date, source_file_name
FROM dallas_inspections WHERE inspection_date IS NOT NULL
