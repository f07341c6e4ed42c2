-- uses: chicago_failure_follow_up
WITH waits AS (
    SELECT year(inspection_date)::INT AS year, days_to_pass,
        ifnull(days_to_pass, (SELECT max(inspection_date) FROM chicago_inspection_upsert) - inspection_date)::INT
            AS days
    FROM chicago_failure_follow_up WHERE license IS NOT NULL
), steps AS (
    SELECT year, days, count(days_to_pass) AS passed, count(*) - passed AS still_open,
        (SELECT count(*) FROM waits WHERE year = w.year AND days >= w.days) AS waiting
    FROM waits w GROUP BY year, days
)
SELECT *, (
    SELECT list_reduce(list((waiting - passed) / waiting ORDER BY days), lambda a, b: a * b)
    FROM steps WHERE year = s.year AND days <= s.days
) AS unresolved_share
FROM steps s
