{common}
SELECT f.file_id, f.path, f.declared_rows,
  coalesce(a.arrived_rows, 0) AS arrived_rows, coalesce(s.silver_rows, 0) AS silver_rows,
  f.declared_rows = coalesce(a.arrived_rows, 0) AS matches
FROM landed_files f
LEFT JOIN (SELECT file_id, count(DISTINCT row_id) AS arrived_rows FROM user_records GROUP BY file_id) a USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS silver_rows FROM silver GROUP BY file_id) s USING (file_id)
WHERE lower(f.layer) = 'bronze' AND NOT ends_with(f.path, '/')
