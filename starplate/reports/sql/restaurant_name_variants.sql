-- uses: dim_restaurant_current, normalized_names
WITH named AS (
    SELECT r.*, n.normal AS name, a.normal AS place
    FROM dim_restaurant_current r
    JOIN normalized_names n ON n.raw = r.restaurant_name
    JOIN normalized_names a ON a.raw = r.address
), pairs AS (
    SELECT feed, a.restaurant_key AS key_a, b.restaurant_key AS key_b,
        a.restaurant_name AS name_a, b.restaurant_name AS name_b,
        regexp_extract_all(a.name, '(?s).') AS x, regexp_extract_all(b.name, '(?s).') AS y,
        list_distinct(x || y) AS alphabet
    FROM named a JOIN named b USING (feed, zip, place) WHERE a.restaurant_key < b.restaurant_key
)
-- DuckDB counts edits in bytes, so each pair is first respelled in an alphabet of single bytes.
SELECT feed, key_a, key_b, name_a, name_b, levenshtein(
    array_to_string(list_transform(x, lambda c: chr(list_position(alphabet, c))), ''),
    array_to_string(list_transform(y, lambda c: chr(list_position(alphabet, c))), '')
)::INT AS distance
FROM pairs WHERE distance <= 2
