-- uses: fact_dallas_inspection_violation
WITH bridged AS (SELECT inspection_fact_key, violation_key, violation_desc FROM fact_dallas_inspection_violation),
    cited AS (SELECT inspection_fact_key, sha256(violation_desc), violation_desc FROM dallas_filled_slots)
SELECT *, 'borrowed' AS problem FROM (FROM bridged EXCEPT FROM cited)
UNION ALL
SELECT *, 'lost' FROM (FROM cited EXCEPT FROM bridged)
