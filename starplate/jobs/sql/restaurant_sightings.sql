-- uses: chicago_keyed_rows, dallas_keyed_rows
SELECT 'chicago' AS feed, restaurant_key, dba_name AS restaurant_name, address, zip_str AS zip, risk,
    latitude, longitude, inspection_date, inspection_type, load_dt
FROM chicago_keyed_rows
UNION ALL
SELECT 'dallas', restaurant_key, restaurant_name, street_address, zip, NULL,
    latitude, longitude, inspection_date, inspection_type, load_dt
FROM dallas_keyed_rows
