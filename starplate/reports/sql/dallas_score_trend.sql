-- uses: dallas_inspection_upsert
SELECT inspection_fact_key, restaurant_key, inspection_date, inspection_score,
    count(*) FILTER (gap <= 365) AS prior_inspections, avg(earlier_score) FILTER (gap <= 365) AS prior_mean_score,
    ifnull(bool_and(inspection_score < earlier_score) FILTER (gap <= 365), false) AS new_low,
    min(gap)::INT AS days_since_previous
FROM (
    SELECT i.*, i.inspection_date - e.inspection_date AS gap, e.inspection_score AS earlier_score
    FROM dallas_inspection_upsert i
    LEFT JOIN dallas_inspection_upsert e ON e.restaurant_key = i.restaurant_key
        AND e.inspection_date < i.inspection_date
) GROUP BY 1, 2, 3, 4
