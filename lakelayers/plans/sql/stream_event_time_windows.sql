{common}
SELECT date_trunc('hour', exported_at) AS window_start,
       date_trunc('hour', exported_at) + INTERVAL 1 HOUR AS window_end, count(*) AS rows
FROM (
  SELECT row_id, exported_at,
    max(exported_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
  FROM bronze
) WHERE exported_at IS NOT NULL AND NOT coalesce(exported_at < watermark, false)
GROUP BY ALL
