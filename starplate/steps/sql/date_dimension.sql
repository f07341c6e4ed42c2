SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, month(d)::INT AS month,
    monthname(d) AS month_name, quarter(d)::INT AS quarter, week(d)::INT AS week_of_year, day(d)::INT AS day_of_month
FROM (SELECT DISTINCT inspection_date AS d FROM chicago_inspections) WHERE d IS NOT NULL
