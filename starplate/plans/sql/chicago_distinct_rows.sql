SELECT DISTINCT
    inspection_id,
    ifnull(new_dba_name, dba_name) AS dba_name,
    ifnull(new_aka_name, aka_name) AS aka_name,
    ifnull(new_address, address) AS address,
    ifnull(new_city, city) AS city,
    license, facility_name, risk, state, zip, zip::VARCHAR AS zip_str,
    inspection_date, inspection_type, results, violations, latitude, longitude, location, filename,
    violation_count, valid_coordinates, valid_zip, violation_code, violation_code2, violation_description,
    load_dt, source_file_path, source_file_name,
    scores.score AS violation_score_chicago
FROM chicago_inspections
-- The score of each upper-cased result.
LEFT JOIN (
    VALUES ('PASS', 90), ('PASS W/ CONDITIONS', 80), ('PASS W/ CONDITION', 80), ('PASS W/CONDITIONS', 80),
           ('FAIL', 70), ('NO ENTRY', 0)
) AS scores(result, score) ON scores.result = upper(results)
