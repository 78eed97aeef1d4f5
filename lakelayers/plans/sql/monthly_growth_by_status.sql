{common}
SELECT status, signup_year, signup_month, users,
  (users::DOUBLE / lag(users) OVER (PARTITION BY status ORDER BY signup_year, signup_month) - 1) * 100 AS growth_pct
FROM (SELECT status, CAST(year(d) AS INTEGER) AS signup_year, CAST(month(d) AS INTEGER) AS signup_month,
             count(*) AS users FROM silver GROUP BY ALL)
