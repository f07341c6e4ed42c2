-- uses: silver_chicago
SELECT * FROM silver_chicago
