{common}
SELECT age_group, count(email) AS user_count, avg(salary) AS avg_salary, stddev_samp(salary) AS salary_std
FROM active WHERE age_group IS NOT NULL GROUP BY ALL
