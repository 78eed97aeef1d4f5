{common},
keys AS (
  SELECT row_id, 'e:' || lower(regexp_replace(email, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS key FROM bronze
  WHERE email IS NOT NULL AND lower(regexp_replace(email, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'noreply@example.com'
  UNION ALL
  SELECT row_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM bronze
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
),
edges AS (SELECT DISTINCT a.row_id AS src, b.row_id AS dst FROM keys a JOIN keys b USING (key)),
reach AS (SELECT src, min(dst) AS cluster_id FROM (
  WITH RECURSIVE r(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src
  ) SELECT * FROM r) GROUP BY src),
labelled AS (
  SELECT b.row_id, coalesce(r.cluster_id, b.row_id) AS cluster_id FROM bronze b LEFT JOIN reach r ON r.src = b.row_id
)
SELECT row_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_rows FROM labelled
