-- uses: chicago_license_history
WITH periods AS (
    SELECT quarter_start, (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS snapshot_date
    FROM (
        SELECT unnest(generate_series(date_trunc('quarter', min(inspection_date)), max(inspection_date),
            INTERVAL 3 MONTH))
            AS quarter_start
        FROM chicago_inspection_upsert
    )
)
SELECT snapshot_date, zip, risk, count(*) AS licenses, count(*) FILTER (began >= quarter_start) AS new_licenses
FROM (SELECT *, min(valid_from) OVER (PARTITION BY license) AS began FROM chicago_license_history)
JOIN periods ON valid_from <= snapshot_date AND (valid_to IS NULL OR valid_to > snapshot_date)
GROUP BY 1, 2, 3
