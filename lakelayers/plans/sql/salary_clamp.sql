{common}
SELECT row_id, CASE WHEN s < 0 THEN 0 WHEN s > 200000 THEN 200000 ELSE s END AS salary,
       CASE WHEN s IS NULL THEN NULL ELSE s < 0 OR s > 200000 END AS clamped
FROM (SELECT row_id, CAST(salary AS BIGINT) AS s FROM bronze)
