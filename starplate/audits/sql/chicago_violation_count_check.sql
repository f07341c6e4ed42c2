-- uses: silver_chicago
SELECT *, CASE WHEN declared_max IS NULL THEN 'undeclared' WHEN declared_min < declared_max THEN 'conflicting'
               WHEN found_count < declared_max THEN 'too_few_rows' ELSE 'too_many_rows' END AS problem
FROM (
    SELECT inspection_id, source_file_path, min(violation_count) AS declared_min, max(violation_count) AS declared_max,
        count(DISTINCT violations) AS found_count
    FROM silver_chicago WHERE inspection_id IS NOT NULL GROUP BY inspection_id, source_file_path
) WHERE found_count IS DISTINCT FROM declared_min OR found_count IS DISTINCT FROM declared_max
