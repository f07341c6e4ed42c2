-- uses: silver_dallas
SELECT date_trunc('month', inspection_date)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (has_critical_any AND flag = 'no') AS flag_missed,
    count(*) FILTER (has_critical_any IS NOT TRUE AND flag = 'yes') AS flag_unfounded,
    count(*) FILTER (flag NOT IN ('yes', 'no')) AS flag_unknown,
    count(*) FILTER (error IS NULL) AS period_missing, count(*) FILTER (error > 0) AS period_wrong
FROM (
    SELECT *, lower(trim(ifnull(has_critical_flag_original, ''), ' ')) AS flag,
        abs(inspection_year - year(inspection_date)) + abs(inspection_month - month(inspection_date)) AS error
    FROM silver_dallas
) GROUP BY 1
