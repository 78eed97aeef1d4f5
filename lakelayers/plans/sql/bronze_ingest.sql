{common}
SELECT row_id, file_id, ingested_at, exported_at, name, email, phone, age, salary, address, signup_date, status
FROM bronze
