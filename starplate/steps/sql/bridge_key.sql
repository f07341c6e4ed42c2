-- uses: dallas_filled_slots
SELECT inspection_fact_key, sha256(violation_desc) AS violation_key,
    sha256(inspection_fact_key || '||' || violation_key) AS inspection_violation_key
FROM dallas_filled_slots
