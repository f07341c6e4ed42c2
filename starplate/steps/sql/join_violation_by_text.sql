-- uses: dallas_filled_slots
SELECT violation_desc, inspection_fact_key, slot, sha256(violation_desc) AS violation_key FROM dallas_filled_slots
