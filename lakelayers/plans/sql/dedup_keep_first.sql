{common}
SELECT email, row_id, name, rows FROM (
  SELECT email, row_id, name, count(*) OVER (PARTITION BY email) AS rows,
         row_number() OVER (PARTITION BY email ORDER BY row_id) AS rn
  FROM bronze
) WHERE rn = 1
