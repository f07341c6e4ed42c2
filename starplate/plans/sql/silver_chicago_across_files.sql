-- uses: silver_chicago
SELECT * EXCLUDE (load_dt, source_file_path, source_file_name),
    min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt, count(DISTINCT source_file_path) AS file_count
FROM silver_chicago GROUP BY ALL
