SELECT restaurant_name, inspection_date, source_file_name, zip_code AS zip
FROM dallas_inspections WHERE regexp_full_match(zip_code, '[0-9]{5}(\r\n|\r|\n)?')
