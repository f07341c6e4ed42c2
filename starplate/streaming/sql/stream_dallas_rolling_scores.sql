-- uses: silver_dallas
SELECT zip, date_trunc('week', inspection_date)::DATE - days_back AS window_start, count(*) AS row_count,
    avg(inspection_score) AS mean_score, count(*) FILTER (has_critical_any) AS critical_rows
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM silver_dallas) GROUP BY 1, 2
