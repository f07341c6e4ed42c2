-- uses: dim_dallas_restaurant, dim_dallas_inspection_type
SELECT s.inspection_fact_key, r.restaurant_key, s.date_key, s.inspection_year, s.inspection_month,
    t.inspection_type_sk, s.inspection_score, s.violation_count, s.has_critical_any,
    s.filename AS source_file_name, s.load_dt AS load_timestamp
FROM dallas_keyed_rows s
JOIN dim_dallas_restaurant r USING (restaurant_name, street_address, zip)
JOIN dim_dallas_inspection_type t ON t.inspection_type_name = s.inspection_type
