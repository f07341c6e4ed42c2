-- uses: dallas_keyed_rows
SELECT DISTINCT restaurant_key, restaurant_name, COLUMNS('^street_'), zip, latitude, longitude FROM dallas_keyed_rows
