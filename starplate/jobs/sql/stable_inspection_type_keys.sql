-- uses: restaurant_sightings
SELECT feed, inspection_type AS inspection_type_name,
    row_number() OVER (PARTITION BY feed ORDER BY min(load_dt), inspection_type)::INT AS inspection_type_sk,
    min(load_dt) AS first_load_dt
FROM restaurant_sightings GROUP BY feed, inspection_type
