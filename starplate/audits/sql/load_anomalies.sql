WITH landed AS (
    SELECT 'chicago' AS feed, load_dt, valid_zip = 'Valid'
        AND ifnull(new_dba_name, dba_name) || inspection_date || inspection_type || zip || results IS NOT NULL AS kept
    FROM chicago_inspections
    UNION ALL
    SELECT 'dallas', load_dt, restaurant_name || inspection_date || inspection_type IS NOT NULL
        AND regexp_full_match(zip_code, '[0-9]{5}(\r\n|\r|\n)?') AND inspection_score <= 100
        AND (inspection_score < 90 OR list_count(slots) <= 3)
    FROM (SELECT *, list_value(*COLUMNS('^violation_description_')) AS slots FROM dallas_inspections)
), load_days AS (
    SELECT feed, make_timestamp(epoch_us(load_dt))::DATE AS load_date, count(*) AS landed_rows,
        count(*) FILTER (kept IS NOT TRUE) AS rejected_rows, rank() OVER (PARTITION BY feed ORDER BY load_date) AS n,
        (load_date - lag(load_date) OVER (PARTITION BY feed ORDER BY load_date))::INT AS days_waited
    FROM landed GROUP BY 1, 2
), compared AS (
    SELECT d.*, avg(p.landed_rows) AS usual_rows, (sum(p.rejected_rows) + 1) / (sum(p.landed_rows) + 2) AS rate,
        max(p.days_waited) AS longest_wait
    FROM load_days d LEFT JOIN load_days p ON p.feed = d.feed AND p.n BETWEEN d.n - 8 AND d.n - 1 GROUP BY ALL
)
SELECT feed, load_date, days_waited, landed_rows, usual_rows, rejected_rows, landed_rows * rate AS usual_rejected,
    list_filter([
        if(landed_rows < usual_rows / 2, 'volume_down', NULL),
        if(landed_rows > usual_rows * 2, 'volume_up', NULL),
        if(rejected_rows > usual_rejected + 4 * sqrt(usual_rejected * (1 - rate)), 'rejections_up', NULL),
        if(days_waited > 2 * longest_wait, 'after_gap', NULL)
    ], lambda alert: alert IS NOT NULL AND n > 8) AS alerts
FROM compared
