-- uses: chicago_license_history
SELECT inspection_id, i.license, inspection_date, results, version AS prior_version, h.dba_name AS prior_dba_name,
    h.address AS prior_address, h.zip AS prior_zip, h.risk AS prior_risk,
    (inspection_date - valid_from)::INT AS days_on_record
FROM chicago_inspection_upsert i
LEFT JOIN chicago_license_history h
    ON h.license = i.license AND valid_from < inspection_date AND inspection_date <= ifnull(valid_to, 'infinity'::DATE)
