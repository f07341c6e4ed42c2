-- uses: dallas_judged_rows
SELECT *, sha256(concat_ws('|', restaurant_key, date_key, inspection_type)) AS inspection_fact_key
FROM (
    SELECT *,
        sha256(concat_ws('||', restaurant_name, ifnull(street_address, 'NA'), zip)) AS restaurant_key,
        strftime(inspection_date, '%Y%m%d')::INT AS date_key
    FROM dallas_judged_rows WHERE len(failed_rules) = 0
)
