{entries},
gen AS (
  SELECT run_id,
    min(line_id) FILTER (WHERE starts_with(message, 'Generating ')) AS g0
  FROM entries GROUP BY run_id
),
times AS (
  SELECT e.run_id,
    max(logged_at) FILTER (WHERE e.line_id = g0) AS s,
    arg_min(logged_at, e.line_id) FILTER (WHERE e.line_id > g0 AND starts_with(message, 'Successfully generated')) AS t
  FROM entries e JOIN gen USING (run_id) GROUP BY e.run_id
),
asked AS (
  SELECT run_id,
    TRY_CAST(regexp_extract(arg_min(message, line_id) FILTER (WHERE regexp_matches(message, '^Generating (-?[0-9]+) records with (-?[0-9]+) duplicates')),
                            '^Generating (-?[0-9]+) records with (-?[0-9]+) duplicates', 1) AS BIGINT) AS records,
    TRY_CAST(regexp_extract(arg_min(message, line_id) FILTER (WHERE regexp_matches(message, '^Generating (-?[0-9]+) records with (-?[0-9]+) duplicates')),
                            '^Generating (-?[0-9]+) records with (-?[0-9]+) duplicates', 2) AS BIGINT) AS copies
  FROM entries GROUP BY run_id
)
SELECT run_id, records, copies, date_diff('microsecond', s, t) / 1e6 AS seconds,
  CASE WHEN date_diff('microsecond', s, t) <> 0 THEN (records + copies) / (date_diff('microsecond', s, t) / 1e6) END AS rows_per_second
FROM times JOIN asked USING (run_id) WHERE s IS NOT NULL AND t IS NOT NULL
