{common}
SELECT status, count(email) AS user_count, avg(age) AS avg_age, avg(salary) AS avg_salary
FROM silver GROUP BY ALL
