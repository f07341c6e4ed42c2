-- uses: dallas_keyed_rows
SELECT inspection_fact_key, restaurant_key, restaurant_name, street_address, zip, inspection_date, inspection_type,
    inspection_score, violation_count, ifnull(has_critical_any, false) AS has_critical, load_dt, source_file_path
FROM dallas_keyed_rows
QUALIFY row_number() OVER (
    PARTITION BY inspection_fact_key
    ORDER BY load_dt DESC, source_file_path DESC, inspection_score DESC, violation_count DESC,
        ifnull(has_critical_any, false) DESC, restaurant_name DESC, street_address DESC NULLS LAST, zip DESC
) = 1
