{common}
SELECT CAST(row_number() OVER (ORDER BY users DESC, domain) AS INTEGER) AS rank, domain, users
FROM (SELECT lower(split_part(email, '@', -1)) AS domain, count(*) AS users FROM silver GROUP BY ALL)
ORDER BY users DESC, domain LIMIT 10
