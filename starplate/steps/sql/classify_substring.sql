SELECT inspection_type, count(*) AS count,
    ifnull(list_filter(['Complaint', 'Canvass', 'License'], lambda word: contains(inspection_type, word))[1], 'Other')
        AS inspection_category
FROM chicago_inspections GROUP BY inspection_type
