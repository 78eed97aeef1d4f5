{entries}
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
  CASE WHEN bool_or(level = 'ERROR') THEN 'failed'
       WHEN bool_or(starts_with(message, 'Run finished successfully')) THEN 'succeeded'
       ELSE 'incomplete' END AS outcome,
  split_part(arg_min(message, line_id) FILTER (WHERE level = 'ERROR'), chr(10), 1) AS error,
  arg_min(logger, line_id) FILTER (WHERE level = 'ERROR') AS error_logger
FROM entries GROUP BY run_id
