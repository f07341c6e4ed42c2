-- uses: fact_dallas_inspection, dim_dallas_date
SELECT inspection_type_name,
    CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
        AS level,
    year, quarter, month, count(*) AS inspections, avg(inspection_score) AS mean_score,
    min(inspection_score) AS min_score, median(inspection_score::DOUBLE) AS median_score
FROM (
    SELECT * FROM fact_dallas_inspection
    QUALIFY row_number() OVER (PARTITION BY inspection_fact_key ORDER BY load_timestamp DESC, inspection_score DESC) = 1
)
JOIN dim_dallas_date USING (date_key)
JOIN dim_dallas_inspection_type USING (inspection_type_sk)
GROUP BY inspection_type_name, ROLLUP (year, quarter, month)
