SELECT inspection_id, violation_code, source_file_name, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS load_dt
FROM chicago_inspections
