-- uses: inspections_conformed
SELECT *, rank() OVER (PARTITION BY feed, year ORDER BY critical_share DESC)::INT AS rank
FROM (
    SELECT feed, zip, year(inspection_date)::INT AS year, count(*) AS inspections,
        count(DISTINCT restaurant_key) AS restaurants, count(*) FILTER (has_critical) AS critical_inspections,
        sum(violation_count)::BIGINT AS violations, avg(score) AS mean_score,
        critical_inspections / inspections AS critical_share
    FROM inspections_conformed GROUP BY 1, 2, 3
)
