SELECT restaurant_name, inspection_date, source_file_name, inspection_type
FROM dallas_inspections WHERE inspection_type IS NOT NULL
