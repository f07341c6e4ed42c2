-- uses: chicago_inspection_upsert
SELECT f.inspection_id, f.license, f.inspection_date,
    first(n.inspection_id ORDER BY n.inspection_date, n.inspection_id) AS next_inspection_id,
    first(n.results ORDER BY n.inspection_date, n.inspection_id) AS next_results,
    min(n.inspection_date - f.inspection_date)::INT AS days_to_next,
    (min(n.inspection_date - f.inspection_date) FILTER (n.score IN (80, 90)))::INT AS days_to_pass
FROM chicago_inspection_upsert f
LEFT JOIN chicago_inspection_upsert n ON n.license = f.license AND n.inspection_date > f.inspection_date
WHERE f.failed GROUP BY 1, 2, 3
