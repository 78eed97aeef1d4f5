{common}
SELECT date_trunc('hour', ingested_at) AS window_start,
       date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE exported_at < ingested_at - INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT email) AS emails
FROM (SELECT DISTINCT row_id, ingested_at, exported_at, email FROM user_records)
GROUP BY ALL
