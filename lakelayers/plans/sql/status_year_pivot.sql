{common}
SELECT CAST(year(d) AS INTEGER) AS signup_year,
  count(*) FILTER (WHERE status = 'Active') AS active, count(*) FILTER (WHERE status = 'Inactive') AS inactive,
  count(*) FILTER (WHERE status = 'Pending') AS pending, count(*) FILTER (WHERE status = 'Unknown') AS unknown,
  count(*) FILTER (WHERE status NOT IN ('Active', 'Inactive', 'Pending', 'Unknown')) AS other,
  count(*) AS total
FROM silver GROUP BY ALL
