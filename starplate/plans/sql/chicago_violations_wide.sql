-- uses: chicago_inspection_upsert, chicago_violation_upsert
SELECT inspection_id, inspection_date, results,
    t[1] AS violation_desc_1, t[2] AS violation_desc_2, t[3] AS violation_desc_3, t[4] AS violation_desc_4,
    t[5] AS violation_desc_5, t[6] AS violation_desc_6, t[7] AS violation_desc_7, t[8] AS violation_desc_8,
    t[9] AS violation_desc_9, t[10] AS violation_desc_10, t[11] AS violation_desc_11, t[12] AS violation_desc_12,
    t[13] AS violation_desc_13, t[14] AS violation_desc_14, t[15] AS violation_desc_15, t[16] AS violation_desc_16,
    t[17] AS violation_desc_17, t[18] AS violation_desc_18, t[19] AS violation_desc_19, t[20] AS violation_desc_20,
    t[21] AS violation_desc_21, t[22] AS violation_desc_22, t[23] AS violation_desc_23, t[24] AS violation_desc_24,
    t[25] AS violation_desc_25, ifnull(t[26:], []) AS overflow
FROM chicago_inspection_upsert
LEFT JOIN (
    SELECT inspection_id, list(ifnull(violation_description, violation_code) ORDER BY violation_code) AS t
    FROM chicago_violation_upsert GROUP BY inspection_id
) USING (inspection_id)
