-- uses: fact_chicago_inspection, dim_chicago_date
SELECT grouping(year, inspection_category, risk_category)::INT AS grouping_level, year, inspection_category,
    risk_category,
    count(DISTINCT inspection_fact_key) AS inspections,
    count(DISTINCT inspection_fact_key) FILTER (upper(inspection_result) = 'FAIL') AS failed_inspections,
    failed_inspections / inspections AS fail_rate, count(DISTINCT restaurant_key) AS restaurants
FROM fact_chicago_inspection
JOIN dim_chicago_date USING (date_key)
JOIN dim_chicago_inspection_type USING (inspection_type_sk)
WHERE inspection_fact_key IS NOT NULL
GROUP BY CUBE (year, inspection_category, risk_category) HAVING count(*) > 0
