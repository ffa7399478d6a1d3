"""Reference SQL for the weekly operations jobs, for DuckDB over the raw tables.

Tables are registered under their own names (``slot_capacity``,
``schedule_views``, ``bookings``, ``network_weekly``, ``subscribers_weekly``).
Weeks run Monday to Sunday: ``date_trunc('week', d)`` is the Monday, plus six
days the Sunday that labels the week. Timestamps are cast straight to a date.
"""

from __future__ import annotations

_WEEK_OF = "CAST(date_trunc('week', CAST({t} AS DATE)) AS DATE) + 6"


def _hours(cond: str, col: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN {col} END) AS DOUBLE) / 4"


def _capacity_cols(type_name: str, suffix: str) -> str:
    t = f"doctor_type = '{type_name}'"
    a = f"{t} AND doctor_accepting_new_patients = 'available'"
    return f"""
  {_hours(t, 'booked_appointments')} AS hours_booked_{suffix},
  {_hours(a, 'available_appointments')} AS hours_unused_{suffix},
  {_hours(a, 'total_appointments')} AS new_pt_hours_offered_{suffix},
  {_hours(t, 'total_appointments')} AS all_hours_offered_{suffix},
  CAST(sum(CASE WHEN {t} THEN booked_appointments END) AS DOUBLE)
    / nullif(sum(CASE WHEN {t} THEN total_appointments END), 0) AS utilization_{suffix}_pct"""


WEEKLY_CAPACITY_SQL = f"""
SELECT reporting_week_ending,{_capacity_cols('Dentist', 'dentist')},{_capacity_cols('Pediatricians', 'pediatricians')}
FROM slot_capacity
GROUP BY reporting_week_ending
"""

_SEGMENTS = [
    ("credit_rx", "Credit", "Initial dental"),
    ("credit_surgery", "Credit", "Initial surgery"),
    ("employer_rx", "Employer", "Initial dental"),
    ("employer_surgery", "Employer", "Initial surgery"),
]


def _wait_means() -> str:
    return ",\n".join(
        f"  avg(CASE WHEN subscriber_plan_type_1 = '{plan}' AND booking_type = '{bt}' "
        f"THEN hours_from_schedule_viewed_to_next_available END) AS {stem}_initial_avg_hrs_to_nxt_available"
        for stem, plan, bt in _SEGMENTS
    )


_DISTINCT_VIEWS = f"""
views AS (
  SELECT DISTINCT *, {_WEEK_OF.format(t='schedule_viewed_event_date_utc')} AS reporting_week_ending
  FROM schedule_views
)"""

SCHEDULE_VIEWS_LANDED_SQL = f"WITH {_DISTINCT_VIEWS} SELECT * FROM views"

WEEKLY_WAIT_SQL = f"""
WITH {_DISTINCT_VIEWS}
SELECT reporting_week_ending,
{_wait_means()}
FROM views
GROUP BY reporting_week_ending
"""

_STATE_WAIT = f"""
{_DISTINCT_VIEWS},
state_wait AS (
  SELECT reporting_week_ending, booking_state,
{_wait_means()}
  FROM views
  GROUP BY reporting_week_ending, booking_state
)"""

WEEKLY_STATE_WAIT_SQL = f"WITH {_STATE_WAIT} SELECT * FROM state_wait"


def _breach_counts() -> str:
    return ",\n".join(
        f"  count(CASE WHEN {stem}_initial_avg_hrs_to_nxt_available > 72 THEN booking_state END)"
        f" AS {stem}_greater_than_72_hrs_to_next_available_count"
        for stem, _, _ in _SEGMENTS
    )


WEEKLY_WAIT_BREACHES_SQL = f"""
WITH {_STATE_WAIT}
SELECT reporting_week_ending,
{_breach_counts()}
FROM state_wait
GROUP BY reporting_week_ending
"""

_CURRENT_BOOKINGS = """
current_bookings AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)"""

BOOKINGS_CURRENT_SQL = f"WITH {_CURRENT_BOOKINGS} SELECT * FROM current_bookings"


def _count(cond: str) -> str:
    # count(CASE ...) rather than count_if, which is NULL when every condition is NULL.
    return f"count(CASE WHEN {cond} THEN 1 END)"


def _rate(num: str, den: str) -> str:
    return f"CAST({_count(num)} AS DOUBLE) / nullif({_count(den)}, 0)"


_PED = "doctor_type = 'Pediatricians'"
_DENT = "doctor_type = 'Dentist'"
_NS = "status = 'no-showed'"
_INI = "booking_sequence_type = 'initial'"

WEEKLY_NO_SHOW_SQL = f"""
WITH {_CURRENT_BOOKINGS}
SELECT {_WEEK_OF.format(t='booking_start_date_utc')} AS reporting_week_ending,
  {_rate(f'{_PED} AND {_NS}', _PED)} AS pediatricians_no_show_rate,
  {_rate(f'{_PED} AND {_NS} AND {_INI}', f'{_PED} AND {_INI}')} AS pediatricians_initial_no_show_rate,
  {_rate(f'{_DENT} AND {_NS}', _DENT)} AS dentist_no_show_rate,
  {_rate(f'{_DENT} AND {_NS} AND {_INI}', _DENT)} AS dentist_initial_no_show_rate
FROM current_bookings
GROUP BY 1
"""

BOOKING_STATUS_AS_OF_SQL = f"""
WITH as_of AS (SELECT DISTINCT {_WEEK_OF.format(t='updated_at')} AS as_of_week FROM bookings),
known AS (
  SELECT as_of_week, bookings.* FROM as_of JOIN bookings ON updated_at < as_of_week + 1
  QUALIFY row_number() OVER (PARTITION BY as_of_week, booking_id ORDER BY updated_at DESC) = 1
)
SELECT as_of_week, {_WEEK_OF.format(t='booking_start_date_utc')} AS reporting_week_ending, count(*) AS booking_count,
  {_count("status <> 'scheduled'")} AS settled_count,
  {_rate(f'{_PED} AND {_NS}', _PED)} AS pediatricians_no_show_rate,
  {_rate(f'{_PED} AND {_NS} AND {_INI}', f'{_PED} AND {_INI}')} AS pediatricians_initial_no_show_rate,
  {_rate(f'{_DENT} AND {_NS}', _DENT)} AS dentist_no_show_rate,
  {_rate(f'{_DENT} AND {_NS} AND {_INI}', _DENT)} AS dentist_initial_no_show_rate
FROM known
GROUP BY 1, 2
HAVING {_WEEK_OF.format(t='any_value(booking_start_date_utc)')} <= as_of_week
"""


def _sum_if(cond: str, col: str) -> str:
    return f"sum(CASE WHEN {cond} THEN {col} END)"


WEEKLY_NETWORK_SQL = f"""
SELECT reporting_date_week AS reporting_week_ending,
  CAST({_sum_if(_PED, 'active_doctors')} AS BIGINT) AS total_pediatricians,
  CAST({_sum_if("specialty_final = 'Specialist'", 'active_doctors')} AS BIGINT) AS total_specialists,
  CAST({_sum_if("specialty_final = 'NP'", 'active_doctors')} AS BIGINT) AS total_np,
  CAST({_sum_if("specialty_final = 'PCP'", 'active_doctors')} AS BIGINT) AS other_non_psych,
  max(CASE WHEN dental_total_hours_offered <> 0 THEN dental_total_hours_offered END)
    / nullif(CAST({_sum_if(_PED, 'active_doctors')} AS DOUBLE), 0) AS avg_time_offered_per_pediatricians,
  CAST({_sum_if(_DENT, 'active_doctors')} AS BIGINT) AS total_dentist,
  max(CASE WHEN surgery_total_hours_offered <> 0 THEN surgery_total_hours_offered END)
    / nullif(CAST({_sum_if(_DENT, 'active_doctors')} AS DOUBLE), 0) AS avg_time_offered_per_dentist,
  CAST({_sum_if(_PED, 'active_doctors')} + {_sum_if(_DENT, 'active_doctors')} AS BIGINT) AS network_count
FROM network_weekly
GROUP BY reporting_date_week
"""


def _net(cond: str) -> str:
    return (
        f"CAST({_sum_if(cond, 'active_subscribers')} - "
        f"{_sum_if(cond, 'active_and_employer_disengaged_subscribers')} AS BIGINT)"
    )


WEEKLY_MEMBERS_SQL = f"""
SELECT reporting_date_week + 6 AS reporting_week_ending,
  {_net('TRUE')} AS active_subscribers_net_disengaged,
  {_net("subscriber_last_plan_type IN ('Dental', 'Dental Maintenance')")} AS active_subscribers_net_disengaged_dental,
  {_net("subscriber_last_plan_type = 'Surgery'")} AS active_subscribers_net_disengaged_surgery,
  {_net("subscriber_last_plan_type = 'Dental + Surgery'")} AS active_subscribers_net_disengaged_dental_surgery
FROM subscribers_weekly
GROUP BY 1
"""


def weekly_ops_report_sql(since: str = "2021-01-01") -> str:
    """The scorecard over capacity weeks ending on or after ``since``, newest first."""
    return f"""
WITH capacity AS ({WEEKLY_CAPACITY_SQL}),
wait AS ({WEEKLY_WAIT_SQL}),
breaches AS ({WEEKLY_WAIT_BREACHES_SQL}),
no_show AS ({WEEKLY_NO_SHOW_SQL}),
network AS ({WEEKLY_NETWORK_SQL}),
members AS ({WEEKLY_MEMBERS_SQL})
SELECT a.*,
  b.credit_rx_initial_avg_hrs_to_nxt_available, b.credit_surgery_initial_avg_hrs_to_nxt_available,
  b.employer_rx_initial_avg_hrs_to_nxt_available, b.employer_surgery_initial_avg_hrs_to_nxt_available,
  c.credit_rx_greater_than_72_hrs_to_next_available_count,
  c.credit_surgery_greater_than_72_hrs_to_next_available_count,
  c.employer_rx_greater_than_72_hrs_to_next_available_count,
  c.employer_surgery_greater_than_72_hrs_to_next_available_count,
  d.pediatricians_no_show_rate, d.pediatricians_initial_no_show_rate,
  d.dentist_no_show_rate, d.dentist_initial_no_show_rate,
  e.total_pediatricians, e.total_np, e.other_non_psych, e.avg_time_offered_per_pediatricians,
  e.total_dentist, e.avg_time_offered_per_dentist, e.network_count,
  f.active_subscribers_net_disengaged, f.active_subscribers_net_disengaged_dental,
  f.active_subscribers_net_disengaged_surgery, f.active_subscribers_net_disengaged_dental_surgery
FROM capacity a
LEFT JOIN wait b ON a.reporting_week_ending = b.reporting_week_ending
LEFT JOIN breaches c ON a.reporting_week_ending = c.reporting_week_ending
LEFT JOIN no_show d ON a.reporting_week_ending = d.reporting_week_ending
LEFT JOIN network e ON a.reporting_week_ending = e.reporting_week_ending
LEFT JOIN members f ON a.reporting_week_ending = f.reporting_week_ending
WHERE a.reporting_week_ending >= DATE '{since}'
ORDER BY a.reporting_week_ending DESC
"""


REPORT_WEEKLY_OPS_SQL = weekly_ops_report_sql()

WEEKLY_WAIT_BY_PROVIDER_SQL = """
WITH once AS (
  SELECT DISTINCT view_id, doctor_id, doctor_type, subscriber_plan_type_1 AS plan, booking_type AS kind,
         hours_from_schedule_viewed_to_next_available AS hours,
         CAST(date_trunc('week', schedule_viewed_event_date_utc) AS DATE) + 6 AS reporting_week_ending
  FROM schedule_views
)
SELECT reporting_week_ending, doctor_id, doctor_type, avg(hours) AS avg_hrs_to_nxt_available,
  avg(hours) FILTER (plan = 'Credit' AND kind = 'Initial dental') AS credit_rx_initial_avg_hrs_to_nxt_available,
  avg(hours) FILTER (plan = 'Credit' AND kind = 'Initial surgery') AS credit_surgery_initial_avg_hrs_to_nxt_available,
  avg(hours) FILTER (plan = 'Employer' AND kind = 'Initial dental') AS employer_rx_initial_avg_hrs_to_nxt_available,
  avg(hours) FILTER (plan = 'Employer' AND kind = 'Initial surgery') AS employer_surgery_initial_avg_hrs_to_nxt_available
FROM once GROUP BY ALL
"""
