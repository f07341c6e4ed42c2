-- uses: landed_lags
SELECT feed, source_file_path, max(load_dt) AS loaded_at, count(*) AS row_count,
    min(inspection_date) AS first_date, max(inspection_date) AS last_date,
    count(*) FILTER (lag_days > 30) AS late_rows, count(*) FILTER (lag_days < 0) AS future_rows,
    count(*) FILTER (lag_days IS NULL) AS undated_rows, max(lag_days) AS max_lag_days
FROM landed_lags GROUP BY feed, source_file_path
