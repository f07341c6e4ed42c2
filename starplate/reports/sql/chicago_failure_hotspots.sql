-- uses: chicago_inspection_upsert
WITH RECURSIVE hot AS (
    SELECT floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x,
        count(DISTINCT restaurant_key) AS restaurants, count(*) AS failures
    FROM chicago_inspection_upsert WHERE failed AND latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66
    GROUP BY 1, 2 HAVING restaurants > 1
), reached(cell_y, cell_x, y, x, n) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, failures FROM hot
    UNION
    SELECT r.cell_y, r.cell_x, h.cell_y, h.cell_x, h.failures
    FROM reached r JOIN hot h ON h.cell_y BETWEEN r.y - 1 AND r.y + 1 AND h.cell_x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, restaurants, failures, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x,
    count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_failures
FROM hot JOIN reached USING (cell_y, cell_x) GROUP BY 1, 2, 3, 4
