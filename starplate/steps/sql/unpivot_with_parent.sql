-- uses: dallas_filled_slots
SELECT inspection_fact_key, slot, violation_desc FROM dallas_filled_slots
