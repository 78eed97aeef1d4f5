{common},
long AS (
  SELECT row_id, c.column_name, c.value
  FROM bronze, LATERAL (VALUES ('name', name), ('email', email), ('phone', phone), ('age', age),
                               ('salary', salary), ('address', address), ('signup_date', signup_date),
                               ('status', status)) AS c(column_name, value)
)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(value, '[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS blanks,
  count(DISTINCT value) AS distinct,
  CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY column_name
