{entries}
SELECT logger, trim(split_part(split_part(message, chr(10), 1), ':', 1)) AS headline,
       count(DISTINCT run_id) AS runs, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM entries WHERE level = 'ERROR' GROUP BY ALL
