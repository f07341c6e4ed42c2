-- uses: chicago_inspection_upsert
WITH visits AS (
    SELECT *, max(inspection_date) OVER () AS today, min(inspection_date) OVER (PARTITION BY license) AS first_date,
        max(inspection_date) FILTER (score IN (70, 80, 90)) OVER (PARTITION BY license) AS last_completed
    FROM chicago_inspection_upsert
)
SELECT license, dba_name, address, zip, risk, last_completed,
    (today - ifnull(last_completed, first_date))::INT AS days_waiting,
    count(*) FILTER (last_completed IS NULL OR inspection_date > last_completed) OVER (PARTITION BY license)
        AS attempts_since
FROM visits WHERE license IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY license ORDER BY inspection_date DESC, inspection_id DESC) = 1
    AND upper(results) != 'OUT OF BUSINESS' AND days_waiting > 365
