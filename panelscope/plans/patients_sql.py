"""Reference SQL for the patient jobs, for DuckDB over the raw tables."""

_CURRENT = """
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1"""

PROVIDER_PANEL_GROWTH_SQL = f"""
WITH visits AS (
  SELECT CAST(date_trunc('week', CAST(booking_start_date_utc AS DATE)) AS DATE) + 6 AS week, doctor_id, doctor_type, subscriber_id
  FROM ({_CURRENT}) WHERE status = 'completed'
), firsts AS (SELECT doctor_id, doctor_type, subscriber_id, min(week) AS first_week FROM visits GROUP BY ALL)
SELECT week AS reporting_week_ending, doctor_id, doctor_type,
  count(DISTINCT CASE WHEN seen AND first_week = week THEN subscriber_id END) AS new_patients,
  count(DISTINCT CASE WHEN seen AND first_week < week THEN subscriber_id END) AS returning_patients,
  count(DISTINCT subscriber_id) AS panel_size
FROM (
  SELECT w.week, f.*, EXISTS (
    SELECT 1 FROM visits v WHERE v.doctor_id = f.doctor_id AND v.doctor_type IS NOT DISTINCT FROM f.doctor_type
      AND v.subscriber_id = f.subscriber_id AND v.week = w.week) AS seen
  FROM (SELECT DISTINCT week, doctor_id, doctor_type FROM visits) w JOIN firsts f
    ON f.doctor_id = w.doctor_id AND f.doctor_type IS NOT DISTINCT FROM w.doctor_type AND f.first_week <= w.week
)
GROUP BY ALL
"""

VIEW_BOOKING_CONVERSION_SQL = f"""
WITH current_bookings AS ({_CURRENT}), views AS (
  SELECT *, EXISTS (
    SELECT 1 FROM current_bookings b WHERE b.subscriber_id = v.subscriber_id AND b.doctor_id = v.doctor_id
      AND b.booking_start_date_utc BETWEEN v.schedule_viewed_event_date_utc
        AND v.schedule_viewed_event_date_utc + INTERVAL 672 HOURS) AS booked
  FROM (SELECT DISTINCT * FROM schedule_views) v
)
SELECT CAST(date_trunc('week', CAST(schedule_viewed_event_date_utc AS DATE)) AS DATE) + 6 AS reporting_week_ending,
  booking_type, hours_from_schedule_viewed_to_next_available > 72 AS over_72_hours,
  count(*) AS view_count, count(CASE WHEN booked THEN 1 END) AS booked_view_count,
  count(CASE WHEN booked THEN 1 END) / CAST(count(*) AS DOUBLE) AS booked_rate
FROM views GROUP BY 1, 2, 3
"""

SCHEDULE_VIEW_SESSIONS_SQL = """
WITH views AS (
  SELECT *, schedule_viewed_event_date_utc AS seen_at FROM (SELECT DISTINCT * FROM schedule_views)
), marked AS (
  SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY subscriber_id ORDER BY seen_at) <= INTERVAL 30 MINUTES AS goes_on FROM views
), numbered AS (
  SELECT *, count(CASE WHEN goes_on THEN NULL ELSE 1 END) OVER (PARTITION BY subscriber_id ORDER BY seen_at ROWS UNBOUNDED PRECEDING) AS nth
  FROM marked
)
SELECT subscriber_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS view_count,
  count(DISTINCT CASE WHEN doctor_id IS NOT NULL THEN concat(doctor_id, '|', doctor_type, '|', doctor_type IS NULL) END) AS provider_count,
  min(hours_from_schedule_viewed_to_next_available) AS shortest_wait_hours
FROM numbered GROUP BY subscriber_id, nth
"""

TIME_TO_RETURN_VISIT_SQL = f"""
WITH visits AS (
  SELECT DISTINCT subscriber_id, doctor_type, CAST(booking_start_date_utc AS DATE) AS day FROM ({_CURRENT}) WHERE status = 'completed'
), patients AS (
  SELECT doctor_type, min(day) AS first, list_sort(list(day))[2] AS second FROM visits GROUP BY subscriber_id, doctor_type
), followed AS (
  SELECT doctor_type, coalesce(second, (SELECT max(day) FROM visits)) - first AS days, second IS NOT NULL AS back FROM patients
), counted AS (
  SELECT r.doctor_type, r.days,
    (SELECT count(*) FROM followed f WHERE f.doctor_type IS NOT DISTINCT FROM r.doctor_type AND f.days >= r.days) AS at_risk,
    count(*) AS returned
  FROM followed r WHERE back GROUP BY ALL
)
SELECT doctor_type, CAST(days AS INTEGER) AS days, at_risk, returned,
  1 - product(1 - returned / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY doctor_type ORDER BY days) AS returned_share
FROM counted
"""

PATIENT_REACH_SQL = f"""
WITH visits AS (
  SELECT DISTINCT subscriber_id, doctor_type, CAST(date_trunc('week', CAST(booking_start_date_utc AS DATE)) AS DATE) + 6 AS week
  FROM ({_CURRENT}) WHERE status = 'completed'
), weeks AS (SELECT DISTINCT doctor_type, week FROM visits)
SELECT f.doctor_type, f.week AS first_week, l.week AS last_week, count(DISTINCT subscriber_id) AS patient_count
FROM weeks f JOIN weeks l ON l.doctor_type IS NOT DISTINCT FROM f.doctor_type AND f.week <= l.week
JOIN visits v ON v.doctor_type IS NOT DISTINCT FROM f.doctor_type AND v.week BETWEEN f.week AND l.week
GROUP BY ALL
"""

STATE_DEMAND_AND_CAPACITY_SQL = f"""
WITH current_bookings AS ({_CURRENT}), views AS (
  SELECT CAST(date_trunc('week', CAST(schedule_viewed_event_date_utc AS DATE)) AS DATE) + 6 AS week, booking_state AS state,
    doctor_type, subscriber_id, EXISTS (
      SELECT 1 FROM current_bookings b WHERE b.subscriber_id = v.subscriber_id AND b.doctor_type = v.doctor_type
        AND b.booking_start_date_utc BETWEEN v.schedule_viewed_event_date_utc
          AND v.schedule_viewed_event_date_utc + INTERVAL 672 HOURS) AS booked
  FROM (SELECT DISTINCT * FROM schedule_views) v
), demand AS (
  SELECT week, state, doctor_type, count(DISTINCT subscriber_id) AS viewing,
    count(DISTINCT subscriber_id) - count(DISTINCT CASE WHEN booked THEN subscriber_id END) AS unserved
  FROM views GROUP BY ALL
), capacity AS (
  SELECT reporting_week_ending AS week, practice_state AS state, s.doctor_type,
    sum(CASE WHEN doctor_accepting_new_patients = 'available' THEN available_appointments / 4.0 END) AS hours
  FROM slot_capacity s LEFT JOIN (SELECT DISTINCT doctor_id, doctor_type, practice_state FROM provider_roster) r
    ON r.doctor_id = s.doctor_id AND r.doctor_type = s.doctor_type
  GROUP BY ALL
)
SELECT coalesce(d.week, c.week) AS reporting_week_ending, coalesce(d.state, c.state) AS state,
  coalesce(d.doctor_type, c.doctor_type) AS doctor_type,
  coalesce(viewing, 0) AS viewing_patients, coalesce(unserved, 0) AS unserved_patients, CAST(hours AS DOUBLE) AS open_hours
FROM demand d FULL JOIN capacity c ON c.week = d.week AND c.state IS NOT DISTINCT FROM d.state
  AND c.doctor_type IS NOT DISTINCT FROM d.doctor_type
"""
