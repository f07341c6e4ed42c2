-- uses: chicago_distinct_rows
SELECT * FROM chicago_distinct_rows
