-- uses: silver_chicago
WITH counted AS (
    SELECT DISTINCT license, inspection_id, inspection_date, violation_score_chicago AS score
    FROM silver_chicago WHERE license IS NOT NULL AND inspection_id IS NOT NULL
)
SELECT license, inspection_id, inspection_date, inspection_date + 30 AS deadline
FROM counted f
WHERE score = 70 AND inspection_date + 30 < (SELECT max(inspection_date) FROM counted) AND NOT EXISTS (
    SELECT 1 FROM counted p
    WHERE p.license = f.license AND p.score IN (80, 90) AND p.inspection_date - f.inspection_date BETWEEN 1 AND 30
)
