{common}
SELECT CAST(row_number() OVER (ORDER BY rows DESC, email) AS INTEGER) AS rank, email, rows,
       rows / (SELECT count(*) FROM bronze) AS share
FROM (SELECT email, count(*) AS rows FROM bronze GROUP BY email)
ORDER BY rows DESC, email LIMIT 20
