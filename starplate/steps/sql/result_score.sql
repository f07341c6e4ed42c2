-- uses: chicago_distinct_rows
SELECT results, count(*) AS count,
    (SELECT max(violation_score_chicago) FROM chicago_distinct_rows d WHERE d.results = c.results) AS score
FROM chicago_inspections c GROUP BY results
