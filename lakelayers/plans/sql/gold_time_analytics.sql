{common}
SELECT signup_year, signup_month, count(email) AS user_count, avg(age) AS avg_age,
       avg(salary) AS avg_salary, median(salary)::DOUBLE AS median_salary
FROM active GROUP BY ALL
