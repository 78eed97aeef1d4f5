{common}
SELECT row_id, exported_at, watermark,
       date_diff('microsecond', exported_at, watermark) / 1e6 AS lateness_seconds
FROM (
  SELECT row_id, exported_at,
    max(exported_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
  FROM bronze
) WHERE exported_at IS NOT NULL AND exported_at < watermark
