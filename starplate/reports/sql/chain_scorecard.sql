-- uses: inspections_conformed, normalized_names
WITH chains AS (
    SELECT feed, trim(regexp_replace(normal, '#[0-9]+$', ''), ' ') AS chain_name,
        count(DISTINCT restaurant_key) AS locations, count(*) AS visits, avg(has_critical::INT) AS critical_share
    FROM inspections_conformed JOIN normalized_names ON raw = restaurant_name GROUP BY 1, 2
)
SELECT chain_name, c.locations AS chicago_locations, c.visits AS chicago_visits,
    c.critical_share AS chicago_critical_share,
    d.locations AS dallas_locations, d.visits AS dallas_visits, d.critical_share AS dallas_critical_share
FROM chains c JOIN chains d USING (chain_name) WHERE c.feed = 'chicago' AND d.feed = 'dallas' AND chain_name != ''
