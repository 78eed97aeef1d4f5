SELECT path, min(file_id) AS file_id, max(size_bytes) AS size_bytes, min(landed_at) AS landed_at
FROM landed_files WHERE starts_with(path, 'bronze/') AND NOT ends_with(path, '/') GROUP BY path
