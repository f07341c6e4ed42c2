-- uses: chicago_judged_rows, dallas_judged_rows
WITH rules AS (
    SELECT 'chicago' AS feed, unnest(['dba_name_not_null', 'inspection_date_not_null', 'inspection_type_not_null',
                                      'zip_not_null', 'zip_valid_flag', 'results_not_null']) AS rule
    UNION ALL
    SELECT 'dallas', unnest(['dallas_restaurant_not_null', 'dallas_inspection_date_not_null',
                             'dallas_inspection_type_not_null', 'dallas_zip_not_null', 'dallas_zip_valid',
                             'dallas_score_le_100'])
), tested AS (
    SELECT 'chicago' AS feed, failed_rules FROM chicago_judged_rows
    UNION ALL
    SELECT 'dallas', failed_rules FROM dallas_judged_rows WHERE NOT list_contains(failed_rules, 'implausible_score')
)
SELECT feed, rule, count(*) FILTER (NOT list_contains(failed_rules, rule)) AS passed,
    count(*) FILTER (list_contains(failed_rules, rule)) AS failed
FROM rules LEFT JOIN tested USING (feed) GROUP BY feed, rule
