SELECT path, max(size_bytes) AS size_bytes FROM landed_files
WHERE regexp_full_match(path, 'bronze/[^/]+') GROUP BY path
