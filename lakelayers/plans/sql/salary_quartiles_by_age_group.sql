{common}
SELECT age_group, count(salary) AS users, quantile_cont(salary, 0.25) AS q1,
       quantile_cont(salary, 0.5) AS median, quantile_cont(salary, 0.75) AS q3
FROM active WHERE age_group IS NOT NULL AND salary IS NOT NULL GROUP BY ALL
