-- uses: chicago_keyed_rows
SELECT DISTINCT restaurant_key, license AS license_number, dba_name, aka_name, facility_name, risk AS risk_category,
    address, city, state, zip AS zip_code, latitude, longitude
FROM chicago_keyed_rows
