-- uses: chicago_judged_rows
SELECT * FROM chicago_judged_rows WHERE len(failed_rules) > 0
