SELECT file_id, count(DISTINCT row_id) AS rows, min(ingested_at) AS first_ingested_at
FROM user_records WHERE file_id NOT IN (SELECT file_id FROM landed_files) GROUP BY file_id
