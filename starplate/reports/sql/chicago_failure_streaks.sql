-- uses: chicago_inspection_upsert
SELECT license, first(inspection_id ORDER BY inspection_date, inspection_id) AS first_inspection_id,
    min(inspection_date) AS first_date, max(inspection_date) AS last_date, count(*) AS failures,
    last(next_date ORDER BY inspection_date, inspection_id) AS ended_on
FROM (
    SELECT *, count(*) FILTER (NOT failed) OVER w AS passes_so_far, lead(inspection_date) OVER w AS next_date
    FROM chicago_inspection_upsert WHERE license IS NOT NULL AND score IN (70, 80, 90)
    WINDOW w AS (PARTITION BY license ORDER BY inspection_date, inspection_id)
) WHERE failed GROUP BY license, passes_so_far HAVING count(*) > 1
