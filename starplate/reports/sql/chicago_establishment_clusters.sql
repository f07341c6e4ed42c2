-- uses: dim_chicago_restaurant
WITH RECURSIVE folded AS (
    SELECT DISTINCT restaurant_key, license_number, zip_code,
        trim(translate(dba_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ') AS name,
        trim(translate(address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ') AS place
    FROM dim_chicago_restaurant
), links(here, there) AS (
    SELECT a.restaurant_key, b.restaurant_key FROM folded a JOIN folded b USING (license_number)
    UNION ALL
    SELECT a.restaurant_key, b.restaurant_key FROM folded a JOIN folded b USING (name, place, zip_code)
), reached(restaurant_key, here) AS (
    SELECT restaurant_key, restaurant_key FROM folded
    UNION
    SELECT restaurant_key, there FROM reached JOIN links USING (here)
)
SELECT restaurant_key, min(here) AS establishment_key, count(*) AS key_count FROM reached GROUP BY restaurant_key
