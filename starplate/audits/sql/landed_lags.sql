SELECT *, (make_timestamp(epoch_us(load_dt))::DATE - inspection_date)::INT AS lag_days
FROM (
    SELECT 'chicago' AS feed, source_file_path, load_dt, inspection_date FROM chicago_inspections
    UNION ALL
    SELECT 'dallas', source_file_path, load_dt, inspection_date FROM dallas_inspections
)
