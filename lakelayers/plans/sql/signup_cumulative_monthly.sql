{common}
SELECT signup_year, signup_month, new_users,
  CAST(sum(new_users) OVER (ORDER BY signup_year, signup_month) AS BIGINT) AS cumulative_users
FROM (SELECT CAST(year(d) AS INTEGER) AS signup_year, CAST(month(d) AS INTEGER) AS signup_month,
             count(*) AS new_users FROM silver GROUP BY ALL)
