"""Worked examples and edge cases of the weekly operations jobs (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from panelscope.plans import weekly_ops as wo
from tests.builders import D, table

T = dt.datetime.fromisoformat


def _slots(spark):
    rows = [
        ("2021-01-10", "available", 6, 2, 8),
        ("2021-01-10", "unavailable", 3, 1, 4),
        ("2020-12-27", "available", 1, 1, 2),
    ]
    return table(spark, "slot_capacity", [
        {"reporting_week_ending": D(w), "doctor_id": 1, "doctor_type": "Dentist",
         "doctor_accepting_new_patients": f, "booked_appointments": b,
         "available_appointments": a, "total_appointments": t}
        for w, f, b, a, t in rows
    ])


def _views(spark, rows):
    return table(spark, "schedule_views", [
        {"view_id": i, "schedule_viewed_event_date_utc": T(ts), "subscriber_id": 1,
         "subscriber_plan_type_1": "Credit", "booking_type": "Initial dental",
         "booking_state": state, "hours_from_schedule_viewed_to_next_available": h}
        for i, (ts, h, state) in enumerate(rows)
    ])


def _bookings(spark):
    rows = []
    n = 0
    for dtype in ("Pediatricians", "Dentist"):
        for status, seq in (("no-showed", "initial"), ("completed", "initial"),
                            ("no-showed", "follow-up"), ("no-showed", "follow-up")):
            n += 1
            rows.append({"booking_id": n, "booking_start_date_utc": T("2021-01-05 09:00:00"),
                         "status": status, "doctor_id": 1, "doctor_type": dtype,
                         "booking_sequence_type": seq, "subscriber_id": 1,
                         "updated_at": T("2021-01-06 00:00:00")})
    return table(spark, "bookings", rows)


def _network(spark):
    return table(spark, "network_weekly", [
        {"reporting_date_week": D("2021-01-10"), "doctor_type": "Pediatricians", "specialty_final": s,
         "active_doctors": n, "dental_total_hours_offered": 100.0, "surgery_total_hours_offered": 0.0}
        for s, n in (("NP", 2), ("PCP", 3))
    ])


def _subscribers(spark):
    return table(spark, "subscribers_weekly", [
        {"reporting_date_week": D("2021-01-04"), "subscriber_last_plan_type": p, "member_state": "X",
         "active_subscribers": a, "active_and_employer_disengaged_subscribers": d}
        for p, a, d in (("Dental", 10, 1), ("Dental Maintenance", 5, 2), ("Other", 4, 0))
    ])


def test_scorecard_worked_example(spark):
    views = _views(spark, [
        ("2021-01-04 00:00:00", 24.0, "X"),
        ("2021-01-10 23:59:59", 48.0, "X"),
        ("2021-01-11 00:00:00", 500.0, "X"),
    ])
    rows = wo.report_weekly_ops(
        _slots(spark), views, _bookings(spark), _network(spark), _subscribers(spark)
    ).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["reporting_week_ending"] == D("2021-01-10")
    assert (r["hours_booked_dentist"], r["hours_unused_dentist"], r["new_pt_hours_offered_dentist"],
            r["all_hours_offered_dentist"], r["utilization_dentist_pct"]) == (2.25, 0.5, 2.0, 3.0, 0.75)
    assert r["hours_booked_pediatricians"] is None and r["utilization_pediatricians_pct"] is None
    assert r["credit_rx_initial_avg_hrs_to_nxt_available"] == 36.0
    assert r["employer_rx_initial_avg_hrs_to_nxt_available"] is None
    assert r["credit_rx_greater_than_72_hrs_to_next_available_count"] == 0
    assert r["pediatricians_no_show_rate"] == 0.75 and r["dentist_no_show_rate"] == 0.75
    assert r["pediatricians_initial_no_show_rate"] == 0.5
    assert r["dentist_initial_no_show_rate"] == 0.25
    assert (r["total_pediatricians"], r["total_np"], r["other_non_psych"]) == (5, 2, 3)
    assert r["avg_time_offered_per_pediatricians"] == 20.0
    assert r["total_dentist"] is None and r["network_count"] is None
    assert r["active_subscribers_net_disengaged"] == 16
    assert r["active_subscribers_net_disengaged_dental"] == 12
    assert r["active_subscribers_net_disengaged_surgery"] is None


def test_state_breaches_count_strictly_above(spark):
    views = _views(spark, [
        ("2021-01-05 10:00:00", 72.0, "X"),
        ("2021-01-05 10:00:00", 72.0, "Y"),
        ("2021-01-05 11:00:00", 73.0, "Y"),
        ("2021-01-05 12:00:00", 100.0, None),
    ])
    r = wo.weekly_wait_breaches(views).collect()[0]
    assert r.credit_rx_greater_than_72_hrs_to_next_available_count == 1
    assert r.credit_surgery_greater_than_72_hrs_to_next_available_count == 0


def test_copies_count_once_and_late_rows_keep_their_week(spark):
    views = _views(spark, [("2021-01-05 10:00:00", 10.0, "X"), ("2021-01-06 10:00:00", 20.0, "X")])
    copy = views.where("view_id = 0")
    r = wo.weekly_wait(views.unionByName(copy).unionByName(copy)).collect()[0]
    assert r.credit_rx_initial_avg_hrs_to_nxt_available == 15.0


def test_current_booking_wins_by_updated_at(spark):
    rows = [
        {"booking_id": 1, "booking_start_date_utc": T("2021-01-05 09:00:00"), "status": "no-showed",
         "doctor_id": 1, "doctor_type": "Dentist", "booking_sequence_type": "initial", "subscriber_id": 1,
         "updated_at": T("2021-03-01 00:00:00")},
        {"booking_id": 1, "booking_start_date_utc": T("2021-01-05 09:00:00"), "status": "scheduled",
         "doctor_id": 1, "doctor_type": "Dentist", "booking_sequence_type": "initial", "subscriber_id": 1,
         "updated_at": T("2021-01-01 00:00:00")},
    ]
    bookings = table(spark, "bookings", rows)
    assert [r.status for r in wo.bookings_current(bookings).collect()] == ["no-showed"]
    assert wo.weekly_no_show(bookings).collect()[0].dentist_no_show_rate == 1.0


def test_bookings_before_1970_keep_their_week(spark):
    rows = [{"booking_id": 1, "booking_start_date_utc": T("1969-12-31 09:00:00"), "status": "no-showed",
             "doctor_id": 1, "doctor_type": "Pediatricians", "booking_sequence_type": "initial",
             "subscriber_id": 1, "updated_at": T("1970-01-01 00:00:00")}]
    r = wo.weekly_no_show(table(spark, "bookings", rows)).collect()[0]
    assert r.reporting_week_ending == D("1970-01-04")
    assert (r.pediatricians_no_show_rate, r.pediatricians_initial_no_show_rate) == (1.0, 1.0)


def test_zero_divisors_give_null(spark):
    slots = table(spark, "slot_capacity", [
        {"reporting_week_ending": D("2021-01-10"), "doctor_type": "Dentist", "booked_appointments": 0,
         "available_appointments": 0, "total_appointments": 0}])
    assert wo.weekly_capacity(slots).collect()[0].utilization_dentist_pct is None
    net = table(spark, "network_weekly", [
        {"reporting_date_week": D("2021-01-10"), "doctor_type": "Dentist", "active_doctors": 0,
         "dental_total_hours_offered": 0.0, "surgery_total_hours_offered": -5.0}])
    r = wo.weekly_network(net).collect()[0]
    assert r.avg_time_offered_per_dentist is None and r.total_dentist == 0


def test_nonzero_max_keeps_negative_hours(spark):
    net = table(spark, "network_weekly", [
        {"reporting_date_week": D("2021-01-10"), "doctor_type": "Dentist", "active_doctors": n,
         "surgery_total_hours_offered": h} for n, h in ((1, 0.0), (None, -5.0))])
    assert wo.weekly_network(net).collect()[0].avg_time_offered_per_dentist == -5.0


def test_members_subtract_after_summing(spark):
    subs = table(spark, "subscribers_weekly", [
        {"reporting_date_week": D("2021-01-04"), "subscriber_last_plan_type": "Surgery", "member_state": "X",
         "active_subscribers": a, "active_and_employer_disengaged_subscribers": d}
        for a, d in ((10, None), (5, 2))])
    r = wo.weekly_members(subs).collect()[0]
    assert r.reporting_week_ending == D("2021-01-10")
    assert r.active_subscribers_net_disengaged_surgery == 13


def test_monday_keyed_network_rows_miss_the_scorecard(spark):
    net = table(spark, "network_weekly", [
        {"reporting_date_week": D("2021-01-11"), "doctor_type": "Pediatricians", "active_doctors": 3}])
    empty_views = table(spark, "schedule_views", [])
    rows = wo.report_weekly_ops(
        _slots(spark), empty_views, table(spark, "bookings", []), net, table(spark, "subscribers_weekly", [])
    ).collect()
    assert rows[0].total_pediatricians is None


def test_cutoff_tests_week_end_and_keeps_earlier_days(spark):
    slots = table(spark, "slot_capacity", [
        {"reporting_week_ending": D("2021-01-03"), "doctor_type": "Dentist", "booked_appointments": 4,
         "available_appointments": 0, "total_appointments": 4}])
    views = _views(spark, [("2020-12-28 08:00:00", 30.0, "X")])
    rows = wo.report_weekly_ops(
        slots, views, table(spark, "bookings", []), table(spark, "network_weekly", []),
        table(spark, "subscribers_weekly", []),
    ).collect()
    assert [r.reporting_week_ending for r in rows] == [D("2021-01-03")]
    assert rows[0].credit_rx_initial_avg_hrs_to_nxt_available == 30.0


def test_scorecard_has_one_row_per_capacity_week_newest_first(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from panelscope.sources.tables import read_table

    base = os.path.join(data_dir, "odd")
    t = {n: read_table(spark, base, n) for n in
         ("slot_capacity", "schedule_views", "bookings", "network_weekly", "subscribers_weekly")}
    weeks = [r.reporting_week_ending for r in wo.report_weekly_ops(*t.values(), since="2021-06-01").collect()]
    want = sorted(
        {r[0] for r in t["slot_capacity"].where(F.col("reporting_week_ending") >= "2021-06-01")
         .select("reporting_week_ending").collect()},
        reverse=True,
    )
    assert weeks == want
