SELECT restaurant_name, inspection_date, source_file_name, inspection_score, violation_count
FROM (SELECT *, list_count(list_value(*COLUMNS('^violation_description_')))::INT AS violation_count
    FROM dallas_inspections)
WHERE violation_count <= 3 OR inspection_score < 90
