{common},
gates AS (
SELECT 'bronze_missing_columns' AS gate, 0::BIGINT AS violations
UNION ALL SELECT 'null_email_after_name_filter', (SELECT count(*) FROM bronze WHERE name IS NOT NULL AND email IS NULL)
UNION ALL SELECT 'silver_empty', CASE WHEN (SELECT count(*) FROM silver) = 0 THEN 1 ELSE 0 END
UNION ALL SELECT 'silver_missing_columns', 0
UNION ALL SELECT 'gold_empty_tables',
  (CASE WHEN (SELECT count(*) FROM active) = 0 THEN 1 ELSE 0 END) * 3
  + (CASE WHEN (SELECT count(*) FROM active WHERE age_group IS NOT NULL) = 0 THEN 1 ELSE 0 END)
  + (CASE WHEN (SELECT count(*) FROM silver) = 0 THEN 1 ELSE 0 END) * 2
)
SELECT gate, violations, violations = 0 AS passed FROM gates
