{common}
SELECT status AS raw_status,
  coalesce(nullif(upper(left(trim(status, E' \t\n\r'), 1)) || lower(substr(trim(status, E' \t\n\r'), 2)), ''), 'Unknown') AS cleaned,
  count(*) AS rows
FROM bronze GROUP BY status
