-- uses: delivery_audit, dim_chicago_restaurant, dim_dallas_restaurant
WITH kept AS (
    SELECT 'chicago' AS feed, source_file_path, failed_rules, (
        SELECT count(*) FROM dim_chicago_restaurant r
        WHERE r.license_number = s.license AND r.address = s.address AND r.zip_code = s.zip
    ) AS matches FROM chicago_judged_rows s
    UNION ALL
    SELECT 'dallas', source_file_path, failed_rules, (
        SELECT count(*) FROM dim_dallas_restaurant r
        WHERE r.restaurant_name = s.restaurant_name AND r.street_address = s.street_address AND r.zip = s.zip
    ) FROM dallas_judged_rows s
)
SELECT feed, source_file_path, row_count AS bronze_rows, row_count - count(*) AS duplicate_rows,
    count(*) FILTER (failed_rules[1] = 'implausible_score') AS implausible_rows,
    count(*) FILTER (failed_rules[1] != 'implausible_score') AS rule_dropped_rows,
    count(*) FILTER (len(failed_rules) = 0) AS silver_rows,
    count(*) FILTER (len(failed_rules) = 0 AND matches = 0) AS unmatched_rows,
    sum(if(len(failed_rules) = 0, greatest(matches - 1, 0), 0))::BIGINT AS fanout_rows,
    sum(if(len(failed_rules) = 0, matches, 0))::BIGINT AS fact_rows
FROM kept JOIN delivery_audit USING (feed, source_file_path) GROUP BY feed, source_file_path, row_count
