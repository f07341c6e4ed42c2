-- uses: chicago_inspection_upsert
WITH earlier AS (
    SELECT * FROM chicago_keyed_rows WHERE epoch_us(load_dt) < epoch_us(TIMESTAMP '2024-01-01')
    QUALIFY rank() OVER (PARTITION BY inspection_id ORDER BY load_dt DESC, source_file_path DESC) = 1
), old_state AS (
    SELECT inspection_id, inspection_date, inspection_type, restaurant_key, results,
        count(DISTINCT violation_code) OVER (PARTITION BY inspection_id)::INT AS violation_count
    FROM earlier
    QUALIFY row_number() OVER (
        PARTITION BY inspection_id
        ORDER BY inspection_date DESC, results DESC, inspection_type DESC, dba_name DESC, address DESC NULLS LAST,
            zip DESC, license DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT n.inspection_id, if(o.inspection_id IS NULL, 'insert', 'update') AS change_type,
        list_filter([
            if(n.inspection_date != o.inspection_date, 'inspection_date', NULL),
            if(n.inspection_type != o.inspection_type, 'inspection_type', NULL),
            if(n.restaurant_key != o.restaurant_key, 'restaurant_key', NULL),
            if(n.results != o.results, 'results', NULL),
            if(n.violation_count != o.violation_count, 'violation_count', NULL)
        ], lambda name: name IS NOT NULL) AS changed_columns,
        o.results AS old_results, n.results AS new_results,
        o.violation_count AS old_violation_count, n.violation_count AS new_violation_count, n.load_dt
    FROM chicago_inspection_upsert n LEFT JOIN old_state o ON o.inspection_id = n.inspection_id
)
SELECT * FROM compared WHERE change_type = 'insert' OR len(changed_columns) > 0
