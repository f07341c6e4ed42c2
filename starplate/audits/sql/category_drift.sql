WITH cells AS (
    SELECT 'chicago' AS feed, load_dt,
        unnest(['inspection_type', 'results', 'risk', 'facility_name', 'violation_code', 'violation_description'])
            AS column_name,
        unnest([inspection_type, results, risk, facility_name, violation_code, violation_description]) AS cell
    FROM chicago_inspections
    UNION ALL
    SELECT 'dallas', load_dt, unnest(['inspection_type', 'has_critical', 'inspection_score']),
        unnest([inspection_type, has_critical, inspection_score::VARCHAR])
    FROM dallas_inspections
), counts AS (
    SELECT feed, column_name, year(make_timestamp(epoch_us(load_dt)))::INT + age AS load_year,
        count(*) FILTER (age = 0) AS now, count(*) FILTER (age = 1) AS earlier
    FROM (SELECT *, unnest([0, 1]) AS age FROM cells) GROUP BY 1, 2, 3, cell
), totals AS (
    SELECT *, sum(now) OVER w AS total, nullif(sum(earlier) OVER w, 0) AS earlier_total
    FROM counts WINDOW w AS (PARTITION BY feed, column_name, load_year)
)
SELECT feed, column_name, load_year, total::BIGINT AS row_count, count(*) FILTER (now > 0) AS value_count,
    if(earlier_total > 0, count(*) FILTER (earlier = 0), NULL) AS new_values,
    if(earlier_total > 0, count(*) FILTER (now = 0), NULL) AS lost_values,
    1 - sum(least(now * earlier_total, earlier * total)) / (total * earlier_total) AS shift
FROM totals WHERE total > 0 GROUP BY feed, column_name, load_year, total, earlier_total
