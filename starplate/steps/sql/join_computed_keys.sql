-- uses: fact_dallas_inspection
SELECT restaurant_name, inspection_date, source_file_name, f.inspection_fact_key, fact_rows
FROM dallas_keyed_rows
JOIN (
    SELECT restaurant_key, inspection_year, inspection_month, inspection_fact_key, count(*) AS fact_rows
    FROM fact_dallas_inspection GROUP BY 1, 2, 3, 4
) f USING (restaurant_key)
WHERE f.inspection_year = year(inspection_date) AND f.inspection_month = month(inspection_date)
