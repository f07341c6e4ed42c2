-- uses: chicago_distinct_rows
SELECT *, list_filter([
    if(dba_name IS NULL, 'dba_name_not_null', NULL),
    if(inspection_date IS NULL, 'inspection_date_not_null', NULL),
    if(inspection_type IS NULL, 'inspection_type_not_null', NULL),
    if(zip IS NULL, 'zip_not_null', NULL),
    if(valid_zip IS DISTINCT FROM 'Valid', 'zip_valid_flag', NULL),
    if(results IS NULL, 'results_not_null', NULL)
], lambda rule: rule IS NOT NULL) AS failed_rules
FROM chicago_distinct_rows
