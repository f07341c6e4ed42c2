-- uses: dallas_filled_slots
SELECT DISTINCT sha256(violation_desc) AS violation_key, violation_desc FROM dallas_filled_slots
