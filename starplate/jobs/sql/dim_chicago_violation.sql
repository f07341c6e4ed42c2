-- uses: chicago_keyed_rows
SELECT DISTINCT sha256(violation_code) AS violation_key, violation_code, violation_description, severity_level
FROM chicago_keyed_rows WHERE violation_code IS NOT NULL
