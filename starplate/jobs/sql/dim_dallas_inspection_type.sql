-- uses: silver_dallas
SELECT rank() OVER (ORDER BY inspection_type)::INT AS inspection_type_sk, inspection_type AS inspection_type_name
FROM silver_dallas GROUP BY inspection_type
