-- uses: restaurant_sightings
SELECT feed, restaurant_key, restaurant_name, address, zip, risk, latitude, longitude,
    min(inspection_date) OVER (PARTITION BY feed, restaurant_key) AS first_inspected, inspection_date AS last_inspected
FROM restaurant_sightings
QUALIFY row_number() OVER (
    PARTITION BY feed, restaurant_key
    ORDER BY inspection_date DESC, load_dt DESC, risk DESC NULLS LAST, latitude DESC NULLS LAST,
        longitude DESC NULLS LAST, restaurant_name DESC, address DESC NULLS LAST, zip DESC
) = 1
