-- uses: dim_chicago_restaurant
SELECT inspection_id, violation_code, source_file_name, restaurant_key
FROM silver_chicago JOIN dim_chicago_restaurant USING (address) WHERE license = license_number AND zip = zip_code
