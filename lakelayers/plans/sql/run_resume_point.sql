{entries}
SELECT run_id, last_layer,
  CASE last_layer WHEN 'none' THEN 'bronze' WHEN 'bronze' THEN 'silver' WHEN 'silver' THEN 'gold' END AS resume_from
FROM (
  SELECT run_id,
    CASE WHEN count(DISTINCT regexp_extract(message, '^Successfully loaded ''([^'']*)''', 1)) FILTER (
              WHERE regexp_extract(message, '^Successfully loaded ''([^'']*)''', 1) IN
                    ('active_users', 'time_analytics', 'demographic_analytics', 'status_summary',
                     'yearly_growth', 'exec_dashboard')) = 6 THEN 'gold'
         WHEN bool_or(starts_with(message, 'Successfully cleaned')) THEN 'silver'
         WHEN bool_or(starts_with(message, 'Successfully generated')) THEN 'bronze'
         ELSE 'none' END AS last_layer,
    bool_or(starts_with(message, 'Run finished successfully')) AS finished
  FROM entries GROUP BY run_id
) WHERE NOT finished
