{common}
SELECT row_id, 'null_name' AS reason, name, email, age, signup_date FROM bronze WHERE name IS NULL
UNION ALL
SELECT b.row_id, 'duplicate_email', b.name, b.email, b.age, b.signup_date
FROM bronze b JOIN firsts f ON b.email = f.email
WHERE b.name IS NOT NULL AND b.row_id <> f.row_id
UNION ALL
SELECT j.row_id, j.reason, b.name, j.email, j.age_raw, j.date_raw
FROM judged j JOIN bronze b ON b.row_id = j.row_id
WHERE j.reason IS NOT NULL
