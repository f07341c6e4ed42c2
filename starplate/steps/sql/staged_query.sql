-- uses: dallas_distinct_rows
SELECT * EXCLUDE (slots) FROM dallas_distinct_rows
