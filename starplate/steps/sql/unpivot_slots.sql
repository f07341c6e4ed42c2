SELECT regexp_extract(name, '\d+')::INT AS slot, violation_desc
FROM dallas_inspections UNPIVOT (violation_desc FOR name IN (COLUMNS('^violation_description_')))
