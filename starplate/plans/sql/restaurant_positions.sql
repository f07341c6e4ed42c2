-- uses: restaurant_sightings, normalized_names
WITH judged AS (
    SELECT *, CASE WHEN latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66 THEN 'reported'
                   WHEN longitude BETWEEN 24 AND 50 AND latitude BETWEEN -125 AND -66 THEN 'swapped' END AS own,
        if(own IS NULL, NULL, greatest(latitude, longitude)) AS y,
        if(own IS NULL, NULL, least(latitude, longitude)) AS x
    FROM restaurant_sightings LEFT JOIN normalized_names ON raw = address
    QUALIFY row_number() OVER (
        PARTITION BY feed, restaurant_key
        ORDER BY own IS NULL, inspection_date DESC, load_dt DESC, y DESC, x DESC, own DESC, address DESC NULLS LAST
    ) = 1
), surrounded AS (
    SELECT *, avg(floor(y * 1e6)) FILTER (normal IS NOT NULL) OVER at_address / 1e6 AS address_y,
        avg(floor(x * 1e6)) FILTER (normal IS NOT NULL) OVER at_address / 1e6 AS address_x,
        avg(floor(y * 1e6)) OVER in_zip / 1e6 AS zip_y, avg(floor(x * 1e6)) OVER in_zip / 1e6 AS zip_x
    FROM judged WINDOW at_address AS (PARTITION BY feed, zip, normal), in_zip AS (PARTITION BY feed, zip)
)
SELECT feed, restaurant_key, coalesce(y, address_y, zip_y) AS latitude, coalesce(x, address_x, zip_x) AS longitude,
    coalesce(own, CASE WHEN address_y IS NOT NULL THEN 'same_address' WHEN zip_y IS NOT NULL THEN 'same_zip' END)
        AS evidence
FROM surrounded
