{common}
SELECT name, email, phone, age, salary, address, d AS signup_date, status, signup_year, signup_month, age_group
FROM active
