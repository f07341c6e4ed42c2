-- uses: chicago_current_deliveries
SELECT inspection_id, restaurant_key, license, dba_name, address, zip, risk, latitude, longitude,
    inspection_date, inspection_type, results, violation_score_chicago AS score,
    violation_score_chicago IS NOT DISTINCT FROM 70 AS failed,
    count(DISTINCT violation_code) OVER (PARTITION BY inspection_id)::INT AS violation_count, load_dt, source_file_path
FROM chicago_current_deliveries
QUALIFY row_number() OVER (
    PARTITION BY inspection_id
    ORDER BY inspection_date DESC, results DESC, inspection_type DESC, dba_name DESC, address DESC NULLS LAST, zip DESC,
        license DESC NULLS LAST, risk DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
