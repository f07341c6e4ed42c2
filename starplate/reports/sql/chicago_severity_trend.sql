-- uses: chicago_inspection_upsert, chicago_violation_upsert
WITH monthly AS (
    SELECT zip, date_trunc('month', inspection_date)::DATE AS month_start, count(DISTINCT inspection_id) AS inspections,
        count(*) FILTER (severity_level = 'Critical') AS critical,
        count(*) FILTER (severity_level = 'Serious') AS serious,
        count(*) FILTER (severity_level = 'Minor') AS minor, critical / inspections AS critical_per_inspection
    FROM chicago_inspection_upsert LEFT JOIN chicago_violation_upsert USING (inspection_id) GROUP BY 1, 2
)
SELECT m.*, p.critical_per_inspection AS prior_year_critical_per_inspection
FROM monthly m LEFT JOIN monthly p ON p.zip = m.zip AND p.month_start + INTERVAL 1 YEAR = m.month_start
