WITH statistics AS (
    SELECT 'chicago' AS feed, unnest(list_value(*COLUMNS(*))) AS s FROM (
        SELECT {
            name: first(alias(COLUMNS(*))), is_text: first(typeof(COLUMNS(*))) = 'VARCHAR', total: count(*),
            filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
            blank: count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)), longest: max(length(COLUMNS(*)::VARCHAR))
        } FROM chicago_inspections
    )
    UNION ALL
    SELECT 'dallas', unnest(list_value(*COLUMNS(*))) FROM (
        SELECT {
            name: first(alias(COLUMNS(*))), is_text: first(typeof(COLUMNS(*))) = 'VARCHAR', total: count(*),
            filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
            blank: count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)), longest: max(length(COLUMNS(*)::VARCHAR))
        } FROM dallas_inspections
    )
)
SELECT feed, s.name AS column_name, s.total AS row_count, s.total - s.filled AS null_count,
    s.different AS distinct_count,
    if(s.is_text, s.blank, NULL) AS blank_count, if(s.is_text, s.longest, NULL)::INT AS max_length
FROM statistics
