{common}
SELECT row_id, first_row_id, group_rows FROM (
  SELECT row_id,
    min(row_id) OVER (PARTITION BY name, email, phone, age, salary, address, signup_date, status) AS first_row_id,
    count(*) OVER (PARTITION BY name, email, phone, age, salary, address, signup_date, status) AS group_rows
  FROM bronze
) WHERE row_id > first_row_id
