-- uses: dallas_filled_slots
SELECT inspection_fact_key, inspection_date, inspection_score, source_file_path, slot, violation_desc,
    regexp_matches(violation_desc, 'urgent|critical', 'i') AS is_critical
FROM dallas_filled_slots
UNION ALL
SELECT inspection_fact_key, inspection_date, inspection_score, source_file_path, NULL, NULL, NULL
FROM dallas_keyed_rows WHERE violation_count = 0
