SELECT violation_description, count(*) AS count,
    CASE WHEN violation_description ILIKE '%critical%' OR violation_description ILIKE '%priority%' THEN 'Critical'
         WHEN violation_description ILIKE '%serious%' THEN 'Serious' ELSE 'Minor' END AS severity_level
FROM chicago_inspections GROUP BY violation_description
