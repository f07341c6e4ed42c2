-- uses: date_key
SELECT *, sha256(inspection_id || '|' || d.date_key) AS inspection_fact_key FROM date_key d
