SELECT restaurant_name, inspection_date, source_file_name,
    list_count(list_value(*COLUMNS('^violation_description_')))::INT AS violation_count
FROM dallas_inspections
