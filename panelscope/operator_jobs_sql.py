"""Reference SQL for the single-operator jobs, for DuckDB over the raw tables."""

from __future__ import annotations

from panelscope.plans import market_share_sql as msql
from panelscope.plans import weekly_ops_sql as wsql

_A = msql.ACTIVITY_CTE
_MEASURES = [
    "net_booked_appointments_p", "net_booked_appointments",
    "net_initial_booked_appointments_p", "net_initial_booked_appointments",
    "net_total_appointments_offered_p", "net_total_appointments_offered",
]
_SEG = [
    ("credit_rx_initial", "Credit", "Initial dental"),
    ("credit_surgery_initial", "Credit", "Initial surgery"),
    ("employer_rx_initial", "Employer", "Initial dental"),
    ("employer_surgery_initial", "Employer", "Initial surgery"),
]


def _seg(plan: str, booking_type: str) -> str:
    return f"(subscriber_plan_type_1 = '{plan}' AND booking_type = '{booking_type}')"


def _own(days: int, prefix: str, keys: str = "doctor_user_id, doctor_id, full_name, doctor_type, reporting_city") -> str:
    return f"""
SELECT {keys},
  CAST(sum(net_booked_appointments_p) AS BIGINT) AS {prefix}_net_booked_appointments_p,
  CAST(sum(net_initial_booked_appointments_p) AS BIGINT) AS {prefix}_net_initial_booked_appointments_p,
  CAST(sum(net_total_appointments_offered_p) AS BIGINT) AS {prefix}_net_total_appointments_offered_p
FROM activity WHERE days_from_reporting_week_to_max_week <= {days}
GROUP BY {keys}"""


def _market(days: int, prefix: str) -> str:
    return f"""
SELECT doctor_type, reporting_city,
  CAST(sum(b) AS BIGINT) AS {prefix}_net_booked_appointments,
  CAST(sum(i) AS BIGINT) AS {prefix}_net_initial_booked_appointments,
  CAST(sum(o) AS BIGINT) AS {prefix}_net_total_appointments_offered
FROM (SELECT reporting_week_ending, doctor_type, reporting_city, max(net_booked_appointments) AS b,
             max(net_initial_booked_appointments) AS i, sum(net_total_appointments_offered_p) AS o
      FROM activity WHERE days_from_reporting_week_to_max_week <= {days}
      GROUP BY reporting_week_ending, doctor_type, reporting_city)
GROUP BY doctor_type, reporting_city"""


_PAIRED = f"""
WITH {_A}, s AS ({_market(6, 'r7')}), l AS ({_market(28, 'r28')})
SELECT s.*, l.r28_net_booked_appointments, l.r28_net_initial_booked_appointments, l.r28_net_total_appointments_offered
FROM s JOIN l ON s.doctor_type = l.doctor_type AND s.reporting_city = l.reporting_city"""

SCAN_TABLE_SQL = """
SELECT reporting_week_ending, reporting_week_ending_table_max, doctor_user_id, doctor_id, doctor_type,
       full_name, reporting_city
FROM provider_weekly
"""

PROJECT_COLUMNS_SQL = f"""
WITH {_A}
SELECT doctor_user_id AS user_key, doctor_type AS provider_type, full_name AS provider_name, reporting_city AS city
FROM activity
"""

SWITCH_MEASURES_SQL = f"""
WITH {_A}
SELECT reporting_week_ending, doctor_id, doctor_type, reporting_city, {", ".join(_MEASURES)}
FROM activity
"""

AGE_FROM_ANCHOR_SQL = f"""
WITH {_A}
SELECT reporting_week_ending, doctor_id, doctor_type, reporting_city, days_from_reporting_week_to_max_week
FROM activity
"""

TRAILING_WINDOW_SQL = f"""
WITH {_A}
SELECT * FROM activity WHERE days_from_reporting_week_to_max_week <= 6
"""

SINCE_DATE_SQL = "SELECT * FROM slot_capacity WHERE reporting_week_ending >= DATE '2021-01-01'"

FLAG_SEGMENTS_SQL = (
    "SELECT view_id, "
    + ", ".join(f"{_seg(p, b)} AS {n}" for n, p, b in _SEG)
    + " FROM schedule_views"
)

JOIN_MATCHED_SQL = _PAIRED

JOIN_OPTIONAL_SQL = f"""
WITH {_A}, l AS ({_own(28, 'r28')}), s AS ({_own(6, 'r7')})
SELECT l.doctor_id, l.doctor_type, l.reporting_city, l.doctor_user_id, l.full_name,
       l.r28_net_booked_appointments_p, l.r28_net_initial_booked_appointments_p, l.r28_net_total_appointments_offered_p,
       s.r7_net_booked_appointments_p, s.r7_net_initial_booked_appointments_p, s.r7_net_total_appointments_offered_p
FROM l LEFT JOIN s ON l.doctor_id = s.doctor_id AND l.doctor_type = s.doctor_type AND l.reporting_city = s.reporting_city
"""

_PAIRED_BODY = f"""s AS ({_market(6, 'r7')}), l AS ({_market(28, 'r28')}),
paired AS (
  SELECT s.*, l.r28_net_booked_appointments, l.r28_net_initial_booked_appointments, l.r28_net_total_appointments_offered
  FROM s JOIN l ON s.doctor_type = l.doctor_type AND s.reporting_city = l.reporting_city)"""

ATTACH_TOTALS_SQL = f"""
WITH {_A}, own AS ({_own(28, 'r28')}), {_PAIRED_BODY}
SELECT own.doctor_type, own.reporting_city, own.doctor_user_id, own.doctor_id, own.full_name,
       own.r28_net_booked_appointments_p, own.r28_net_initial_booked_appointments_p,
       own.r28_net_total_appointments_offered_p,
       p.r7_net_booked_appointments, p.r7_net_initial_booked_appointments, p.r7_net_total_appointments_offered,
       p.r28_net_booked_appointments, p.r28_net_initial_booked_appointments, p.r28_net_total_appointments_offered
FROM own LEFT JOIN paired p ON own.doctor_type = p.doctor_type AND own.reporting_city = p.reporting_city
"""

_PROVIDER_KEYS = "doctor_user_id, doctor_id, full_name, doctor_type"

ACTIVE_ROSTER_SQL = f"""
WITH {_A}, l AS ({_own(28, 'r28', _PROVIDER_KEYS)}), s AS ({_own(6, 'r7', _PROVIDER_KEYS)})
SELECT r.doctor_id, r.doctor_type, r.first_name, r.last_name,
       l.r28_net_booked_appointments_p, l.r28_net_initial_booked_appointments_p, l.r28_net_total_appointments_offered_p,
       s.r7_net_booked_appointments_p, s.r7_net_initial_booked_appointments_p, s.r7_net_total_appointments_offered_p
FROM provider_roster r
JOIN l ON r.doctor_id = l.doctor_id AND r.doctor_type = l.doctor_type
LEFT JOIN s ON r.doctor_id = s.doctor_id AND r.doctor_type = s.doctor_type
"""

ALIGN_ON_SPINE_SQL = f"""
WITH capacity AS ({wsql.WEEKLY_CAPACITY_SQL}), no_show AS ({wsql.WEEKLY_NO_SHOW_SQL}), members AS ({wsql.WEEKLY_MEMBERS_SQL})
SELECT a.reporting_week_ending, a.utilization_dentist_pct,
       d.pediatricians_no_show_rate, d.pediatricians_initial_no_show_rate, d.dentist_no_show_rate,
       d.dentist_initial_no_show_rate,
       f.active_subscribers_net_disengaged, f.active_subscribers_net_disengaged_dental,
       f.active_subscribers_net_disengaged_surgery, f.active_subscribers_net_disengaged_dental_surgery
FROM capacity a
LEFT JOIN no_show d ON a.reporting_week_ending = d.reporting_week_ending
LEFT JOIN members f ON a.reporting_week_ending = f.reporting_week_ending
"""

SUM_BY_SQL = f"WITH {_A} {_own(6, 'r7')}"

LATEST_PERIOD_SQL = msql.DATA_ANCHOR_WEEK_SQL

SUM_REPEATED_TOTALS_SQL = f"WITH {_A} {_market(28, 'r28')}"

COUNT_DISTINCT_BY_SQL = f"""
WITH {_A}
SELECT {_PROVIDER_KEYS}, CAST(count(DISTINCT reporting_city) AS BIGINT) AS r28_reporting_citys_count_p
FROM activity WHERE days_from_reporting_week_to_max_week <= 28
GROUP BY {_PROVIDER_KEYS}
"""

SEGMENT_SUM_SQL = """
SELECT reporting_week_ending,
  CAST(sum(CASE WHEN doctor_type = 'Dentist' THEN booked_appointments END) AS BIGINT) AS dentist,
  CAST(sum(CASE WHEN doctor_type = 'Pediatricians' THEN booked_appointments END) AS BIGINT) AS pediatricians
FROM slot_capacity GROUP BY reporting_week_ending
"""

SEGMENT_AVG_SQL = (
    "SELECT reporting_week_ending, "
    + ", ".join(
        f"avg(CASE WHEN {_seg(p, b)} THEN hours_from_schedule_viewed_to_next_available END) AS {n}"
        for n, p, b in _SEG
    )
    + " FROM (SELECT DISTINCT *, CAST(date_trunc('week', CAST(schedule_viewed_event_date_utc AS DATE)) AS DATE) + 6"
    + " AS reporting_week_ending FROM schedule_views) GROUP BY reporting_week_ending"
)

COUNT_BREACHES_SQL = wsql.WEEKLY_WAIT_BREACHES_SQL

NONZERO_MAX_PER_HEAD_SQL = """
SELECT reporting_date_week,
  max(CASE WHEN dental_total_hours_offered <> 0 THEN dental_total_hours_offered END)
    / nullif(CAST(sum(CASE WHEN doctor_type = 'Pediatricians' THEN active_doctors END) AS DOUBLE), 0)
    AS avg_time_offered_per_pediatricians
FROM network_weekly GROUP BY reporting_date_week
"""

RATIO_OF_SUMS_SQL = """
SELECT reporting_week_ending,
  CAST(sum(CASE WHEN doctor_type = 'Dentist' THEN booked_appointments END) AS DOUBLE)
    / nullif(sum(CASE WHEN doctor_type = 'Dentist' THEN total_appointments END), 0) AS dentist,
  CAST(sum(CASE WHEN doctor_type = 'Pediatricians' THEN booked_appointments END) AS DOUBLE)
    / nullif(sum(CASE WHEN doctor_type = 'Pediatricians' THEN total_appointments END), 0) AS pediatricians
FROM slot_capacity GROUP BY reporting_week_ending
"""

EVENT_RATE_SQL = wsql.WEEKLY_NO_SHOW_SQL

NET_OF_SUMS_SQL = wsql.WEEKLY_MEMBERS_SQL.replace(
    "SELECT reporting_date_week + 6 AS reporting_week_ending,", "SELECT reporting_date_week,"
)

RUNNING_COUNT_SQL = f"""
WITH {_A}, own AS ({_own(28, 'r28')})
SELECT *, CAST(count(*) OVER (PARTITION BY doctor_user_id ORDER BY reporting_city ASC NULLS LAST) AS BIGINT)
  AS city_service_counts
FROM own
"""

NUMBER_ROWS_SQL = msql.PROVIDER_CITY_ROW_NUMBER_SQL

NEWEST_FIRST_SQL = wsql.WEEKLY_CAPACITY_SQL + " ORDER BY reporting_week_ending DESC"

NORMALIZE_DATES_SQL = """
SELECT booking_id, CAST(booking_start_date_utc AS DATE) AS booking_start_date_utc, CAST(updated_at AS DATE) AS updated_at
FROM bookings
"""

BUCKET_WEEK_ENDING_SQL = """
SELECT view_id, schedule_viewed_event_date_utc,
  CAST(date_trunc('week', CAST(schedule_viewed_event_date_utc AS DATE)) AS DATE) + 6 AS reporting_week_ending
FROM schedule_views
"""

SHIFT_PERIOD_SQL = """
SELECT reporting_date_week, subscriber_last_plan_type, reporting_date_week + 6 AS reporting_week_ending
FROM subscribers_weekly
"""

ZERO_FILL_SQL = f"""
WITH {_A}, own AS ({_own(28, 'r28')})
SELECT doctor_user_id, doctor_id, full_name, doctor_type, reporting_city,
  coalesce(r28_net_booked_appointments_p, 0) AS r28_net_booked_appointments_p,
  coalesce(r28_net_initial_booked_appointments_p, 0) AS r28_net_initial_booked_appointments_p,
  coalesce(r28_net_total_appointments_offered_p, 0) AS r28_net_total_appointments_offered_p
FROM own
"""

_SHARES = f"""
WITH {_A}, own AS ({_own(28, 'r28')}), {_PAIRED_BODY}
SELECT own.doctor_user_id, own.doctor_id, own.full_name, own.doctor_type, own.reporting_city, {{share}}
FROM own LEFT JOIN paired p ON own.doctor_type = p.doctor_type AND own.reporting_city = p.reporting_city
"""

SHARE_OR_ZERO_SQL = _SHARES.format(share=(
    "coalesce(CAST(own.r28_net_booked_appointments_p AS DOUBLE) / nullif(p.r28_net_booked_appointments, 0), 0.0)"
    " AS r28_net_booked_appointments_share"
))

SHARE_OR_NULL_SQL = _SHARES.format(share=(
    "CAST(coalesce(own.r28_net_total_appointments_offered_p, 0) AS DOUBLE)"
    " / nullif(p.r28_net_total_appointments_offered, 0) AS r28_net_offers_from_total_offers_share"
))

SLOTS_TO_HOURS_SQL = """
SELECT reporting_week_ending, doctor_id, doctor_type,
  CAST(booked_appointments AS DOUBLE) / 4 AS booked_appointments,
  CAST(available_appointments AS DOUBLE) / 4 AS available_appointments,
  CAST(total_appointments AS DOUBLE) / 4 AS total_appointments
FROM slot_capacity
"""

DISPLAY_NAME_SQL = """
SELECT doctor_id, doctor_type, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name
FROM provider_roster
"""

TYPED_KEY_SQL = """
SELECT doctor_id, doctor_type,
  CASE WHEN doctor_type = 'Pediatricians' THEN 'p' || CAST(doctor_id AS VARCHAR) || 'p'
       WHEN doctor_type = 'Dentist' THEN 'd' || CAST(doctor_id AS VARCHAR) || 'd' END AS doctor_user_id
FROM provider_roster
"""
