{common}
SELECT name, email, phone, age, salary, address, signup_date, status FROM silver
