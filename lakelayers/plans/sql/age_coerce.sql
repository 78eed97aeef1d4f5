{common}
SELECT row_id, age, age BETWEEN 18 AND 75 AS in_range
FROM (SELECT row_id, coalesce(CASE WHEN regexp_full_match(age, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
               THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS BIGINT) END, -1) AS age FROM bronze)
