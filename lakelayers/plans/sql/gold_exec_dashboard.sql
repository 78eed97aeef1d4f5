{common}
SELECT signup_year, CAST(sum(user_count) AS BIGINT) AS total_users, avg(avg_salary) AS avg_salary
FROM (SELECT signup_year, signup_month, count(*) AS user_count, avg(salary) AS avg_salary
      FROM active GROUP BY ALL)
GROUP BY ALL
