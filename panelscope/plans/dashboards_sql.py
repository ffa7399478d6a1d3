"""Reference SQL (DuckDB) for the summary of the released dashboard reports."""

from panelscope.plans.market_share_sql import REPORT_CITY_SHARE_SQL, REPORT_PROVIDER_SHARE_SQL
from panelscope.plans.weekly_ops_sql import REPORT_WEEKLY_OPS_SQL

DASHBOARD_RELEASE_SQL = f"""
WITH provider_weekly AS (
  SELECT * FROM provider_weekly_loads
  QUALIFY row_number() OVER (
    PARTITION BY reporting_week_ending, doctor_id, doctor_type, reporting_city
    ORDER BY load_number DESC, line_id DESC) = 1
),
city AS ({REPORT_CITY_SHARE_SQL}),
provider AS ({REPORT_PROVIDER_SHARE_SQL}),
ops AS ({REPORT_WEEKLY_OPS_SQL}),
newest AS (SELECT max(reporting_week_ending_table_max) AS week FROM provider_weekly)
SELECT 'report_city_share' AS report_name, count(*) AS row_count, (SELECT week FROM newest) AS latest_week,
  sum(r28_net_booked_appointments_p)::DOUBLE AS control_total
FROM city
UNION ALL
SELECT 'report_provider_share', count(*), (SELECT week FROM newest), sum(r28_net_booked_appointments_p)::DOUBLE
FROM provider
UNION ALL
SELECT 'report_weekly_ops', count(*), max(reporting_week_ending),
  (SELECT sum(hours) FROM (SELECT hours_booked_dentist AS hours FROM ops
                           UNION ALL SELECT hours_booked_pediatricians FROM ops))
FROM ops
"""
