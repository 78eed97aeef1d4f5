{entries},
starts AS (
  SELECT run_id,
    min(line_id) FILTER (WHERE starts_with(message, 'Generating ')) AS g0,
    min(line_id) FILTER (WHERE starts_with(message, 'Downloaded ''bronze/')) AS c0,
    min(line_id) FILTER (WHERE starts_with(message, 'Downloaded ''silver/')) AS a0
  FROM entries GROUP BY run_id
),
ends AS (
  SELECT e.run_id,
    max(logged_at) FILTER (WHERE e.line_id = g0) AS generate_start,
    arg_min(logged_at, e.line_id) FILTER (WHERE e.line_id > g0 AND starts_with(message, 'Successfully generated')) AS generate_end,
    max(logged_at) FILTER (WHERE e.line_id = c0) AS clean_start,
    arg_min(logged_at, e.line_id) FILTER (WHERE e.line_id > c0 AND starts_with(message, 'Successfully cleaned')) AS clean_end,
    max(logged_at) FILTER (WHERE e.line_id = a0) AS aggregate_start,
    arg_max(logged_at, e.line_id) FILTER (WHERE e.line_id > a0 AND starts_with(message, 'Successfully loaded')) AS aggregate_end,
    arg_min(logged_at, e.line_id) FILTER (WHERE logged_at IS NOT NULL) AS run_start,
    arg_max(logged_at, e.line_id) FILTER (WHERE logged_at IS NOT NULL) AS run_end
  FROM entries e JOIN starts s USING (run_id) GROUP BY e.run_id
),
stacked AS (
  SELECT run_id, 'generate' AS stage, generate_start AS started_at, generate_end AS ended_at FROM ends
  UNION ALL SELECT run_id, 'clean', clean_start, clean_end FROM ends
  UNION ALL SELECT run_id, 'aggregate', aggregate_start, aggregate_end FROM ends
  UNION ALL SELECT run_id, 'run', run_start, run_end FROM ends
)
SELECT run_id, stage, started_at, ended_at, date_diff('microsecond', started_at, ended_at) / 1e6 AS seconds
FROM stacked WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
