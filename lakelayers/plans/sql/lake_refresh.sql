{common}
SELECT 'silver' AS layer, 'silver_users' AS table_name, (SELECT count(*) FROM silver) AS row_count
UNION ALL SELECT 'gold', 'active_users', (SELECT count(*) FROM active)
UNION ALL SELECT 'gold', 'time_analytics', (SELECT count(DISTINCT (signup_year, signup_month)) FROM active)
UNION ALL SELECT 'gold', 'demographic_analytics', (SELECT count(DISTINCT age_group) FROM active)
UNION ALL SELECT 'gold', 'status_summary', (SELECT count(DISTINCT status) FROM silver)
UNION ALL SELECT 'gold', 'yearly_growth', (SELECT count(DISTINCT year(d)) FROM silver)
UNION ALL SELECT 'gold', 'exec_dashboard', (SELECT count(DISTINCT signup_year) FROM active)
