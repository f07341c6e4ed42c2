-- uses: silver_dallas, dim_dallas_restaurant
SELECT restaurant_name, inspection_date, source_file_name, restaurant_key
FROM silver_dallas JOIN dim_dallas_restaurant USING (restaurant_name, street_address, zip)
