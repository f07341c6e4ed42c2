-- uses: expect_or_drop
SELECT 'findings' AS table_name, 'silver' AS quality, count(*) AS row_count, count(DISTINCT inspection_id) AS key_count
FROM expect_or_drop
