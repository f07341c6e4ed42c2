-- uses: chicago_violation_upsert
WITH RECURSIVE total AS (
    SELECT count(DISTINCT inspection_id) AS n FROM chicago_violation_upsert
), holders(inspection_id, codes) AS (
    SELECT inspection_id, [violation_code] FROM chicago_violation_upsert
    UNION ALL
    SELECT inspection_id, list_append(codes, violation_code)
    FROM holders JOIN chicago_violation_upsert USING (inspection_id) WHERE violation_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, violation_code) >= (SELECT greatest(10, n / 500) FROM total)
)
SELECT codes, len(codes)::INT AS set_size, count(*) AS inspections, count(*) / (SELECT n FROM total) AS support
FROM holders WHERE len(codes) > 1 GROUP BY codes
