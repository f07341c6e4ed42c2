-- uses: dallas_distinct_rows
SELECT *, list_filter([
    if(violation_count > 3 AND ifnull(inspection_score, 90) >= 90, 'implausible_score', NULL),
    if(restaurant_name IS NULL, 'dallas_restaurant_not_null', NULL),
    if(inspection_date IS NULL, 'dallas_inspection_date_not_null', NULL),
    if(inspection_type IS NULL, 'dallas_inspection_type_not_null', NULL),
    if(zip IS NULL, 'dallas_zip_not_null', NULL),
    if(regexp_full_match(zip, '[0-9]{5}(\r\n|\r|\n)?'), NULL, 'dallas_zip_valid'),
    if(inspection_score <= 100, NULL, 'dallas_score_le_100')
], lambda rule: rule IS NOT NULL) AS failed_rules
FROM dallas_distinct_rows
