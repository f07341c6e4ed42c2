-- uses: chicago_inspection_upsert
WITH daily AS (
    SELECT *, [dba_name, address, zip::VARCHAR, risk] AS state FROM chicago_inspection_upsert WHERE license IS NOT NULL
    QUALIFY inspection_id = max(inspection_id) OVER (PARTITION BY license, inspection_date)
), changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY license ORDER BY inspection_date)
)
SELECT license, (row_number() OVER w)::INT AS version, dba_name, address, zip, risk, inspection_date AS valid_from,
    lead(inspection_date) OVER w AS valid_to, lead(inspection_date) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY license ORDER BY inspection_date)
