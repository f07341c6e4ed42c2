SELECT * RENAME (zip_code AS zip, has_critical AS has_critical_flag_original),
    list_count(slots)::INT AS violation_count,
    CASE WHEN regexp_matches(list_aggregate(slots, 'string_agg', ' '), 'urgent|critical', 'i') THEN true
         WHEN list_count(slots) = 25 THEN false END AS has_critical_any
FROM (
    SELECT DISTINCT
        restaurant_name, COLUMNS('^street_'), zip_code, COLUMNS('^inspection_'),
        COLUMNS('^violation_description_(\d+)$') AS 'violation_desc_\1',
        lat_long_location, has_critical, latitude, longitude, filename, load_dt, source_file_path, source_file_name,
        list_value(*COLUMNS('^violation_description_')) AS slots
    FROM dallas_inspections
)
