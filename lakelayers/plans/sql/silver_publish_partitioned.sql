{common}
SELECT CAST(year(d) AS INTEGER) AS signup_year, count(*) AS row_count FROM silver GROUP BY ALL
