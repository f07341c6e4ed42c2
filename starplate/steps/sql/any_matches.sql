SELECT restaurant_name, inspection_date, source_file_name,
    CASE WHEN regexp_matches(list_aggregate(slots, 'string_agg', ' '), 'urgent|critical', 'i') THEN true
         WHEN list_count(slots) = 25 THEN false END AS has_critical_any
FROM (SELECT *, list_value(*COLUMNS('^violation_description_')) AS slots FROM dallas_inspections)
