-- uses: silver_chicago
SELECT rank() OVER (ORDER BY inspection_type)::INT AS inspection_type_sk, inspection_type AS inspection_type_name,
    ifnull(list_filter(['Complaint', 'Canvass', 'License'], lambda word: contains(inspection_type, word))[1], 'Other')
        AS inspection_category
FROM silver_chicago GROUP BY inspection_type
