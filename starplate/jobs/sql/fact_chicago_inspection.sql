-- uses: dim_chicago_restaurant, dim_chicago_inspection_type
SELECT sha256(s.inspection_id || '|' || s.date_key) AS inspection_fact_key, r.restaurant_key, s.date_key,
    s.inspection_id, s.inspection_date, t.inspection_type_sk, s.results AS inspection_result,
    s.risk AS risk_category, s.zip AS zip_code, s.address, s.load_dt AS load_timestamp
FROM chicago_keyed_rows s, dim_chicago_restaurant r, dim_chicago_inspection_type t
WHERE r.license_number = s.license AND r.address = s.address AND r.zip_code = s.zip
    AND t.inspection_type_name = s.inspection_type
