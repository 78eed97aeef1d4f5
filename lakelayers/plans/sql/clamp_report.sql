{common}
SELECT file_id, count(*) AS users,
  count(*) FILTER (WHERE CAST(salary_raw AS BIGINT) < 0) AS clamped_low,
  count(*) FILTER (WHERE CAST(salary_raw AS BIGINT) > 200000) AS clamped_high,
  count(*) FILTER (WHERE salary_raw IS NULL) AS missing
FROM silver GROUP BY ALL
