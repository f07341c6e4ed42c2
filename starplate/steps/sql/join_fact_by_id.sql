-- uses: fact_chicago_inspection
SELECT inspection_id, violation_code, source_file_name, inspection_fact_key, fact_rows
FROM silver_chicago
JOIN (SELECT inspection_id, inspection_fact_key, count(*) AS fact_rows FROM fact_chicago_inspection GROUP BY 1, 2)
    USING (inspection_id)
