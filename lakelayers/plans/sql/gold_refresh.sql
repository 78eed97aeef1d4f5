{common}
SELECT 'active_users' AS table_name, (SELECT count(*) FROM active) AS row_count
UNION ALL SELECT 'time_analytics', (SELECT count(DISTINCT (signup_year, signup_month)) FROM active)
UNION ALL SELECT 'demographic_analytics', (SELECT count(DISTINCT age_group) FROM active)
UNION ALL SELECT 'status_summary', (SELECT count(DISTINCT status) FROM silver)
UNION ALL SELECT 'yearly_growth', (SELECT count(DISTINCT year(d)) FROM silver)
UNION ALL SELECT 'exec_dashboard', (SELECT count(DISTINCT signup_year) FROM active)
