SELECT restaurant_name, inspection_date, source_file_name, inspection_score
FROM dallas_inspections WHERE inspection_score <= 100
