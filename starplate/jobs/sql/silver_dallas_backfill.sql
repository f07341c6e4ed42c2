-- uses: silver_dallas
SELECT date_trunc('month', inspection_date)::DATE AS month_start,
    count(*) FILTER (earlier) AS rows_before, count(*) AS rows_after, bool_or(NOT earlier) AS rewritten,
    avg(inspection_score) FILTER (earlier) AS mean_score_before, avg(inspection_score) AS mean_score_after
FROM (SELECT *, epoch_us(load_dt) < epoch_us(TIMESTAMP '2024-07-01') AS earlier FROM silver_dallas)
GROUP BY 1
