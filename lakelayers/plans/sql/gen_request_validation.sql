SELECT request_id,
  NOT (num_records IS NULL OR num_records < 1 OR coalesce(num_duplicates, 0) < 0
       OR coalesce(num_duplicates, 0) > num_records) AS valid,
  CASE WHEN num_records IS NULL OR num_records < 1 THEN 'num_records'
       WHEN coalesce(num_duplicates, 0) < 0 OR coalesce(num_duplicates, 0) > num_records THEN 'num_duplicates' END AS reason
FROM gen_requests
