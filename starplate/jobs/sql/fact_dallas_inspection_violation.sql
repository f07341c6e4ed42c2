-- uses: fact_dallas_inspection, dallas_filled_slots
SELECT sha256(f.inspection_fact_key || '||' || sha256(violation_desc)) AS inspection_violation_key,
    f.inspection_fact_key, sha256(violation_desc) AS violation_key, violation_desc
FROM dallas_filled_slots s JOIN fact_dallas_inspection f USING (restaurant_key)
WHERE f.inspection_year = year(s.inspection_date) AND f.inspection_month = month(s.inspection_date)
