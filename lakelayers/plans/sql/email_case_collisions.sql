{common}
SELECT lower(email) AS folded_email, count(*) AS emails, min(email) AS first_email
FROM silver GROUP BY ALL HAVING count(*) >= 2
