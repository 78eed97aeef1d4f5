WITH landed AS (SELECT DISTINCT row_id, name, email, phone, age, salary, address, signup_date, status FROM user_records),
long AS (
  SELECT row_id, c.column_name, c.value
  FROM landed, LATERAL (VALUES ('name', name), ('email', email), ('phone', phone), ('age', age),
                               ('salary', salary), ('address', address), ('signup_date', signup_date),
                               ('status', status)) AS c(column_name, value)
)
SELECT column_name, token, count(DISTINCT row_id) AS rows FROM (
  SELECT row_id, column_name,
    CASE WHEN value IS NULL THEN '<null>' WHEN value = '' THEN ''
         WHEN value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END AS token
  FROM long
) WHERE token IS NOT NULL GROUP BY ALL
