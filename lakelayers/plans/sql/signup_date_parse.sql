{common}
SELECT row_id, d AS signup_date, strftime(d, '%Y-%m-%d') AS iso FROM (
  SELECT row_id,
    CASE
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN CAST(try_strptime(replace(signup_date, '/', '-'), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        THEN coalesce(CAST(try_strptime(replace(signup_date, '/', '-'), '%m-%d-%Y') AS DATE),
                      CAST(try_strptime(replace(signup_date, '/', '-'), '%d-%m-%Y') AS DATE))
    END AS d
  FROM bronze
)
