-- uses: chicago_keyed_rows
SELECT sha256(violation_code) AS violation_key, violation_code, violation_description, severity_level,
    wording_count, severity_conflict
FROM chicago_keyed_rows
JOIN (
    SELECT violation_code, count(DISTINCT violation_description) AS wording_count,
        count(DISTINCT severity_level) FILTER (violation_description IS NOT NULL) > 1 AS severity_conflict
    FROM chicago_keyed_rows GROUP BY violation_code
) USING (violation_code)
QUALIFY row_number() OVER (
    PARTITION BY violation_code
    ORDER BY violation_description IS NULL, inspection_date DESC, load_dt DESC, violation_description DESC
) = 1
