-- uses: restaurant_sightings
SELECT raw, trim(regexp_replace(
    translate(raw, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[ \t\r\n\x{a0}]+', ' ', 'g'
), ' ') AS normal
FROM (SELECT restaurant_name AS raw FROM restaurant_sightings UNION SELECT address FROM restaurant_sightings)
