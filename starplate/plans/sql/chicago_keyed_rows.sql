-- uses: silver_chicago
SELECT *,
    sha256(concat_ws('||', ifnull(license::VARCHAR, 'NA'), dba_name, ifnull(address, 'NA'), zip)) AS restaurant_key,
    strftime(inspection_date, '%Y%m%d')::INT AS date_key,
    CASE WHEN violation_description ILIKE '%critical%' OR violation_description ILIKE '%priority%' THEN 'Critical'
         WHEN violation_description ILIKE '%serious%' THEN 'Serious' ELSE 'Minor' END AS severity_level
FROM silver_chicago
