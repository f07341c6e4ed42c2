WITH otherwise_valid AS (
    SELECT 'chicago' AS feed, ifnull(new_address, address) AS address, zip::VARCHAR AS delivered_zip,
        zip IS NOT NULL AND valid_zip IS NOT DISTINCT FROM 'Valid' AS accepted,
        valid_zip IS DISTINCT FROM 'Valid' AS flagged
    FROM chicago_inspections
    WHERE ifnull(new_dba_name, dba_name) || inspection_date || inspection_type || results IS NOT NULL
    UNION ALL
    SELECT 'dallas', street_address, zip_code, regexp_full_match(ifnull(zip_code, ''), '[0-9]{5}(\r\n|\r|\n)?'), false
    FROM dallas_inspections
    WHERE restaurant_name || inspection_date || inspection_type IS NOT NULL AND inspection_score <= 100
        AND (inspection_score < 90 OR list_count(list_value(*COLUMNS('^violation_description_'))) <= 3)
), read AS (
    SELECT *, if(regexp_full_match(delivered_zip, '\s*\d{5}(-\d{4})?\s*'), regexp_extract(delivered_zip, '\d{5}'), NULL)
        AS digits
    FROM otherwise_valid
), options AS (
    SELECT feed, address, delivered_zip, count(*) AS landed_rows, bool_or(flagged) AS flagged,
        (SELECT min(digits) FROM read WHERE accepted AND feed = r.feed AND digits = r.digits) AS own,
        (SELECT min(digits) FROM read WHERE accepted AND feed = r.feed AND address = r.address
         HAVING count(DISTINCT digits) = 1) AS shared
    FROM read r WHERE NOT accepted GROUP BY feed, address, delivered_zip, digits
)
SELECT feed, address, delivered_zip, ifnull(own, shared) AS repaired_zip,
    CASE WHEN own IS NOT NULL THEN 'own_digits' WHEN shared IS NOT NULL THEN 'same_address' END AS evidence, landed_rows,
    flagged AND repaired_zip IS NOT NULL AS set_valid_flag
FROM options
