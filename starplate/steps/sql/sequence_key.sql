-- uses: dim_chicago_inspection_type
SELECT inspection_type_sk, inspection_type_name FROM dim_chicago_inspection_type
