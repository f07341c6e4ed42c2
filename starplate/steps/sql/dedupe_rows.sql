-- uses: prefer_cleaned
SELECT DISTINCT * FROM prefer_cleaned
