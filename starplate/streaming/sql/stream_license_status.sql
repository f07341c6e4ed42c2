-- uses: silver_chicago
SELECT license, inspection_date AS last_date, inspection_id AS last_inspection_id, results AS last_results,
    max(inspection_date) FILTER (violation_score_chicago IN (80, 90)) OVER (PARTITION BY license) AS last_pass_date,
    max(inspection_date) FILTER (violation_score_chicago = 70) OVER (PARTITION BY license) AS last_fail_date
FROM silver_chicago WHERE license IS NOT NULL AND inspection_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY license ORDER BY inspection_date DESC, inspection_id DESC, load_dt DESC, source_file_path DESC,
        results DESC
) = 1
