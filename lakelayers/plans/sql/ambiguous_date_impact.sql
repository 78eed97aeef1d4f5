{common}
SELECT email, raw_date, month_first, day_first FROM (
  SELECT email, date_raw AS raw_date, d AS month_first,
         CAST(try_strptime(replace(date_raw, '/', '-'), '%d-%m-%Y') AS DATE) AS day_first,
         CAST(split_part(date_raw, '/', 1) AS INTEGER) AS a, CAST(split_part(date_raw, '/', 2) AS INTEGER) AS b
  FROM silver WHERE regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
) WHERE a <= 12 AND b <= 12 AND month_first IS DISTINCT FROM day_first
