-- uses: chicago_inspection_upsert
WITH businesses AS (
    SELECT license, failed, radians(latitude) AS lat, radians(longitude) AS lon
    FROM chicago_inspection_upsert WHERE license IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY license ORDER BY inspection_date DESC, inspection_id DESC) = 1
        AND latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66
)
SELECT a.license, a.failed, count(*) FILTER (b.license != a.license) AS neighbours,
    count(*) FILTER (b.license != a.license AND b.failed) AS failed_neighbours
FROM businesses a JOIN businesses b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
WHERE 2 * 6371000 * asin(sqrt(
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)
)) <= 250
GROUP BY 1, 2
