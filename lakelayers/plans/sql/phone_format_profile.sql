{common}
SELECT format, digits, count(*) AS rows FROM (
  SELECT CASE WHEN phone IS NULL THEN 'null'
              WHEN regexp_full_match(phone, '\([0-9]{3}\) [0-9]{3}-[0-9]{4}') THEN 'formatted'
              WHEN regexp_full_match(phone, '[0-9]{10}') THEN 'bare' ELSE 'other' END AS format,
         CAST(length(regexp_replace(phone, '[^0-9]', '', 'g')) AS INTEGER) AS digits
  FROM bronze
) GROUP BY ALL
