{entries}
SELECT line_id, run_id, logged_at, logger, level, message FROM entries
