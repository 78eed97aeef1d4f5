{common}
SELECT CASE grouping(signup_year, age_group) WHEN 0 THEN 'detail' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       signup_year, age_group, count(*) AS users, avg(salary) AS avg_salary
FROM active GROUP BY ROLLUP (signup_year, age_group)
