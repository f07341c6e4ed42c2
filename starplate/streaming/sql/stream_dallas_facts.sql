-- uses: dallas_keyed_rows
WITH earlier AS (SELECT * FROM dallas_keyed_rows WHERE epoch_us(load_dt) < epoch_us(TIMESTAMP '2024-01-01'))
SELECT inspection_fact_key, restaurant_key, restaurant_key IN (SELECT restaurant_key FROM earlier) AS known_restaurant,
    date_key, inspection_type_sk, inspection_score, violation_count, has_critical_any, load_dt
FROM dallas_keyed_rows
LEFT JOIN (
    SELECT inspection_type, rank() OVER (ORDER BY inspection_type)::INT AS inspection_type_sk
    FROM earlier GROUP BY inspection_type
) USING (inspection_type)
