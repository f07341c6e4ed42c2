-- uses: dallas_keyed_rows
SELECT * FROM (
    SELECT inspection_fact_key, restaurant_key, inspection_date, inspection_score, load_dt, source_file_path,
        generate_subscripts(slots, 1)::INT AS slot, unnest(slots) AS violation_desc
    FROM dallas_keyed_rows
) WHERE violation_desc IS NOT NULL
