-- uses: chicago_keyed_rows
SELECT DISTINCT restaurant_key, license, dba_name, address, zip FROM chicago_keyed_rows
