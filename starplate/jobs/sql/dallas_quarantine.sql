-- uses: dallas_judged_rows
SELECT * EXCLUDE (slots) FROM dallas_judged_rows WHERE len(failed_rules) > 0
