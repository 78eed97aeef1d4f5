{common}
SELECT format, count(*) AS rows, count(d) AS parsed FROM (
  SELECT CASE WHEN signup_date IS NULL THEN 'null'
              WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
              WHEN regexp_full_match(signup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'slash_dmy'
              WHEN regexp_full_match(signup_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN 'slash_ymd'
              WHEN regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN 'iso_time'
              ELSE 'other' END AS format,
    CASE
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN CAST(try_strptime(replace(signup_date, '/', '-'), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        THEN coalesce(CAST(try_strptime(replace(signup_date, '/', '-'), '%m-%d-%Y') AS DATE),
                      CAST(try_strptime(replace(signup_date, '/', '-'), '%d-%m-%Y') AS DATE))
    END AS d
  FROM bronze
) GROUP BY ALL
