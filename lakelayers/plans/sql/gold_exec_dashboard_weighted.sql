{common}
SELECT signup_year, count(*) AS total_users, avg(salary) AS avg_salary FROM active GROUP BY ALL
