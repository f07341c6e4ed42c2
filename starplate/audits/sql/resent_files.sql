SELECT feed, file_name, arrived_at,
    first(file_name) OVER (PARTITION BY feed, csv_text ORDER BY arrived_at, file_name) AS original_file_name,
    count(*) OVER (PARTITION BY feed, csv_text) AS copies
FROM (SELECT 'chicago' AS feed, * FROM chicago_files UNION ALL SELECT 'dallas', * FROM dallas_files)
WHERE csv_text != '' QUALIFY file_name != original_file_name
