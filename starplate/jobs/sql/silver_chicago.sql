-- uses: chicago_judged_rows
SELECT * EXCLUDE (failed_rules) FROM chicago_judged_rows WHERE len(failed_rules) = 0
