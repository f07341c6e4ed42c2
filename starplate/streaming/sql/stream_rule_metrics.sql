SELECT load_date, rule, count(*) AS checked, count(*) FILTER (broken) AS failed, avg(broken::INT) AS failed_share
FROM (
    SELECT make_timestamp(epoch_us(load_dt))::DATE AS load_date,
        unnest(['dba_name_not_null', 'inspection_date_not_null', 'inspection_type_not_null',
                'zip_not_null', 'zip_valid_flag', 'results_not_null']) AS rule,
        unnest([new_dba_name IS NULL AND dba_name IS NULL, inspection_date IS NULL, inspection_type IS NULL,
                zip IS NULL, valid_zip IS DISTINCT FROM 'Valid', results IS NULL]) AS broken
    FROM chicago_inspections
) GROUP BY load_date, rule
