{common}
SELECT year, new_users,
       (new_users::DOUBLE / lag(new_users) OVER (ORDER BY year) - 1) * 100 AS growth_pct
FROM (SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS new_users FROM silver GROUP BY ALL)
