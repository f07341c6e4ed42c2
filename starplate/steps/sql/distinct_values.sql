-- uses: silver_chicago
SELECT DISTINCT inspection_type FROM silver_chicago
