SELECT * EXCLUDE (new_dba_name, new_aka_name, new_address, new_city) REPLACE (
    ifnull(new_dba_name, dba_name) AS dba_name, ifnull(new_aka_name, aka_name) AS aka_name,
    ifnull(new_address, address) AS address, ifnull(new_city, city) AS city
) FROM chicago_inspections
