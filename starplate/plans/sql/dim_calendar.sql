-- uses: silver_chicago, silver_dallas
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, month(d)::INT AS month,
    monthname(d) AS month_name, quarter(d)::INT AS quarter, week(d)::INT AS week_of_year, day(d)::INT AS day_of_month,
    isoyear(d)::INT AS week_year, isodow(d)::INT AS day_of_week,
    d IN (SELECT inspection_date FROM silver_chicago) AS in_chicago,
    d IN (SELECT inspection_date FROM silver_dallas) AS in_dallas
FROM (
    SELECT unnest(generate_series(min(inspection_date), max(inspection_date), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT inspection_date FROM silver_chicago UNION SELECT inspection_date FROM silver_dallas)
)
