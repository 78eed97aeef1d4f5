{common}
SELECT row_id, age,
  CASE WHEN age > 18 AND age <= 25 THEN '18-24' WHEN age > 25 AND age <= 35 THEN '25-34'
       WHEN age > 35 AND age <= 45 THEN '35-44' WHEN age > 45 AND age <= 55 THEN '45-54'
       WHEN age > 55 AND age <= 65 THEN '55-64' WHEN age > 65 AND age <= 75 THEN '65-74'
       WHEN age > 75 AND age <= 110 THEN '75+' END AS age_group
FROM (SELECT row_id, coalesce(CASE WHEN regexp_full_match(age, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
               THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS BIGINT) END, -1) AS age FROM bronze)
