{common}
SELECT row_id, file_id, name, email, phone, age, salary, address, signup_date, status FROM bronze
