-- uses: chicago_inspection_upsert, chicago_violation_upsert
WITH visits AS (
    SELECT inspection_id, license, dense_rank() OVER (PARTITION BY license ORDER BY inspection_date DESC) AS from_last
    FROM chicago_inspection_upsert WHERE license IS NOT NULL AND score IN (70, 80, 90)
), codes AS (
    SELECT DISTINCT license, from_last, violation_code FROM visits JOIN chicago_violation_upsert USING (inspection_id)
)
SELECT c.violation_code, count(*) AS cited, count(*) FILTER (c.from_last > 1) AS followed, count(n.license) AS repeated,
    repeated / nullif(followed, 0) AS repeat_rate
FROM codes c
LEFT JOIN codes n ON n.license = c.license AND n.violation_code = c.violation_code AND n.from_last = c.from_last - 1
GROUP BY 1
