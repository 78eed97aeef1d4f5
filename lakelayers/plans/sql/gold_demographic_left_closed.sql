{common}
SELECT age_group, count(*) AS user_count, avg(salary) AS avg_salary, stddev_samp(salary) AS salary_std
FROM (
  SELECT salary, CASE WHEN age >= 18 AND age < 25 THEN '18-24' WHEN age >= 25 AND age < 35 THEN '25-34'
    WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54'
    WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 65 AND age < 75 THEN '65-74'
    WHEN age >= 75 AND age < 110 THEN '75+' END AS age_group
  FROM active
) WHERE age_group IS NOT NULL GROUP BY ALL
