"""Reference SQL for the demand forecast, for DuckDB over the raw tables."""

from panelscope.plans.market_share_sql import MARKET_WEEKLY_TOTALS_SQL

MARKET_DEMAND_FORECAST_SQL = f"""
WITH totals AS (
  SELECT doctor_type, reporting_city, reporting_week_ending AS week, net_booked_appointments AS booked
  FROM ({MARKET_WEEKLY_TOTALS_SQL}) WHERE net_booked_appointments IS NOT NULL
), origins AS (
  SELECT unnest([max(reporting_week_ending_table_max), max(reporting_week_ending_table_max) - 28]) AS origin FROM provider_weekly
), means AS (
  SELECT t.doctor_type, t.reporting_city, t.week, n, avg(p.booked) AS mean
  FROM totals t, (SELECT unnest([1, 2, 4, 8, 13, 26]) AS n), totals p
  WHERE p.doctor_type IS NOT DISTINCT FROM t.doctor_type AND p.reporting_city IS NOT DISTINCT FROM t.reporting_city
    AND p.week BETWEEN t.week - 7 * (n - 1) AND t.week
  GROUP BY ALL
), tried AS (
  SELECT origin, ahead, n, mean, a.booked AS actual
  FROM means m, origins, (SELECT unnest([1, 2, 3, 4]) AS ahead), totals a
  WHERE a.doctor_type IS NOT DISTINCT FROM m.doctor_type AND a.reporting_city IS NOT DISTINCT FROM m.reporting_city
    AND a.week = m.week + 7 * ahead AND a.week <= origin AND m.week > origin - 364
), grown AS (
  SELECT origin, ahead, n, CASE WHEN sum(mean) <> 0 AND sum(actual) / sum(mean) > 0 THEN sum(actual) / sum(mean) ELSE 1 END AS growth
  FROM tried GROUP BY ALL
), trust AS (
  SELECT origin, ahead, n, growth, avg(abs(actual - growth * mean)) AS error FROM tried JOIN grown USING (origin, ahead, n) GROUP BY ALL
), expected AS (
  SELECT origin, ahead, doctor_type, reporting_city,
    sum(mean * (1 + growth) / 2 / pow(1 + error, 4)) / sum(1 / pow(1 + error, 4)) AS forecast
  FROM means JOIN origins ON week = origin JOIN trust USING (origin, n) GROUP BY ALL
)
SELECT origins.origin AS origin_week, t.week + 7 * h.ahead AS reporting_week_ending, t.doctor_type, t.reporting_city,
  coalesce(forecast, t.booked) AS booked_forecast, a.booked AS booked_actual
FROM totals t JOIN origins ON t.week = origin CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS ahead) h
LEFT JOIN expected e ON e.origin = origins.origin AND e.ahead = h.ahead
  AND e.doctor_type IS NOT DISTINCT FROM t.doctor_type AND e.reporting_city IS NOT DISTINCT FROM t.reporting_city
LEFT JOIN totals a ON a.week = t.week + 7 * h.ahead
  AND a.doctor_type IS NOT DISTINCT FROM t.doctor_type AND a.reporting_city IS NOT DISTINCT FROM t.reporting_city
"""
