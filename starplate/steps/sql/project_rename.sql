SELECT restaurant_name, COLUMNS('^street_'), zip_code AS zip, COLUMNS('^inspection_'),
    COLUMNS('^violation_description_(\d+)$') AS 'violation_desc_\1',
    lat_long_location, has_critical AS has_critical_flag_original,
    latitude, longitude, filename, load_dt, source_file_path, source_file_name
FROM dallas_inspections
