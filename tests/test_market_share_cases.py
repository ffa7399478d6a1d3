"""Worked examples and edge cases of the market-share jobs, on hand-made rows."""

from __future__ import annotations

import pytest

from panelscope.plans import history
from panelscope.plans import market_share as ms
from tests.builders import D, table, weekly_row


@pytest.fixture
def golden_weekly(spark):
    rows = [
        weekly_row("2021-01-31", "p1p", 1, "Pediatricians", "Avon", 6, 10, 2, 4, 15),
        weekly_row("2021-01-31", "p2p", 2, "Pediatricians", "Avon", 4, 10, 2, 4, 5),
        weekly_row("2021-01-03", "p1p", 1, "Pediatricians", "Avon", 10, 10, 4, 4, 20),
        weekly_row("2020-12-27", "p1p", 1, "Pediatricians", "Avon", 50, 50, 50, 50, 50),
        weekly_row("2021-01-24", "p1p", 1, "Pediatricians", "Bray", 5, 5, 2, 2, 10),
        weekly_row("2021-01-31", "d1d", 1, "Dentist", "Avon", 0, 0, 0, 0, 0),
    ]
    return table(spark, "provider_weekly", rows)


@pytest.fixture
def golden_roster(spark):
    # Names are made up for the test.
    rows = [
        {"doctor_id": 1, "doctor_type": "Pediatricians", "first_name": " Ada ", "last_name": "Lee"},
        {"doctor_id": 2, "doctor_type": "Pediatricians", "first_name": "Bo", "last_name": None},
        {"doctor_id": 1, "doctor_type": "Dentist", "first_name": "Cy", "last_name": "Ng"},
        {"doctor_id": 3, "doctor_type": "Dentist", "first_name": "Di", "last_name": "Oh"},
    ]
    return table(spark, "provider_roster", rows)


def test_city_share_worked_example(golden_weekly):
    got = {
        (r.doctor_user_id, r.reporting_city): (
            r.city_service_counts,
            r.r7_net_booked_appointments_share,
            r.r7_net_offers_from_total_offers_share,
            r.r28_net_booked_appointments_p,
            r.r28_net_booked_appointments,
            r.r28_net_booked_appointments_share,
            r.r28_net_offers_from_total_offers_share,
        )
        for r in ms.report_city_share(golden_weekly).collect()
    }
    assert got == {
        ("p1p", "Avon"): (1, 0.6, 0.75, 16, 20, 0.8, 0.875),
        ("p1p", "Bray"): (2, 0.0, None, 5, 0, 0.0, None),
        ("p2p", "Avon"): (1, 0.4, 0.25, 4, 20, 0.2, 0.125),
        ("d1d", "Avon"): (1, 0.0, None, 0, 0, 0.0, None),
    }


def test_city_share_never_reads_the_other_family(golden_weekly):
    for row in ms.report_city_share(golden_weekly).collect():
        assert 999 not in [v for k, v in row.asDict().items() if k.endswith(("_p", "appointments", "offered"))]


def test_provider_share_worked_example(golden_weekly, golden_roster):
    got = sorted(
        (
            r.doctor_user_id,
            r.doctor_row_number,
            r.full_name,
            r.r7_reporting_citys_count_p,
            r.r7_net_booked_appointments_share,
            r.r28_reporting_citys_count_p,
            r.r28_net_booked_appointments_p,
            r.r28_net_booked_appointments,
            r.r28_net_booked_appointments_share,
        )
        for r in ms.report_provider_share(golden_weekly, golden_roster).collect()
    )
    assert got == [
        ("d1d", 1, "Cy Ng", 1, 0.0, 1, 0, 0, 0.0),
        ("p1p", 2, "Ada Lee", 1, 0.6, 2, 21, 25, 0.84),
        ("p2p", 1, None, 1, 0.4, 1, 4, 25, 0.16),
    ]


def test_window_bounds_and_later_weeks(spark):
    # Ages 6, 7, 28 and 29, plus a week after the anchor (age -7).
    rows = [
        weekly_row(w, "p1p", 1, "Pediatricians", "Avon", 1, 1, 1, 1, 1, table_max="2021-01-31")
        for w in ("2021-01-25", "2021-01-24", "2021-01-03", "2021-01-02", "2021-02-07")
    ]
    own = {r.reporting_city: r for r in ms.provider_city_r7(table(spark, "provider_weekly", rows)).collect()}
    assert own["Avon"].r7_net_booked_appointments_p == 2
    own28 = ms.provider_city_r28(table(spark, "provider_weekly", rows)).collect()
    assert own28[0].r28_net_booked_appointments_p == 4


def test_empty_or_null_anchor_gives_empty_reports(spark, golden_roster):
    empty = table(spark, "provider_weekly", [])
    assert ms.report_city_share(empty).columns == ms.CITY_SHARE_COLUMNS
    assert ms.report_city_share(empty).count() == 0
    no_anchor = table(
        spark, "provider_weekly",
        [weekly_row("2021-01-31", "p1p", 1, "Pediatricians", "Avon", 1, 1, 1, 1, 1, table_max=None)],
    )
    assert ms.report_city_share(no_anchor).count() == 0
    assert ms.report_provider_share(no_anchor, golden_roster).count() == 0
    assert ms.report_provider_share(empty, golden_roster).columns == ms.PROVIDER_SHARE_COLUMNS
    assert ms.data_anchor_week(no_anchor).collect()[0][0] is None


def test_type_totals_take_max_across_weeks_in_short_window(spark):
    # Two dates inside r7 for one market: per-week collapse sums 10 + 20,
    # the type totals' collapse across the window's weeks takes the max, 20.
    rows = [
        weekly_row("2021-01-31", "p1p", 1, "Pediatricians", "Avon", 1, 10, 1, 1, 1),
        weekly_row("2021-01-27", "p1p", 1, "Pediatricians", "Avon", 1, 20, 1, 1, 1),
    ]
    weekly = table(spark, "provider_weekly", rows)
    assert ms.city_totals_r7(weekly).collect()[0].r7_net_booked_appointments == 30
    assert ms.type_totals_r7(weekly).collect()[0].r7_net_booked_appointments == 20


def test_rename_and_duplicate_roster_rows_repeat(spark):
    # Names are made up for the test.
    rows = [
        weekly_row("2021-01-31", "p1p", 1, "Pediatricians", "Avon", 3, 10, 1, 1, 1, name="Ann Lee"),
        weekly_row("2021-01-24", "p1p", 1, "Pediatricians", "Avon", 4, 10, 1, 1, 1, name="Ann Ray"),
    ]
    weekly = table(spark, "provider_weekly", rows)
    report = ms.report_city_share(weekly).collect()
    assert len(report) == 2
    assert {r.r7_net_booked_appointments_p for r in report} == {3}
    roster = table(spark, "provider_roster", [
        {"doctor_id": 1, "doctor_type": "Pediatricians", "first_name": "Ann", "last_name": "Lee"},
        {"doctor_id": 1, "doctor_type": "Pediatricians", "first_name": "Ann ", "last_name": "Lee"},
    ])
    numbers = sorted(r.doctor_row_number for r in ms.report_provider_share(weekly, roster).collect())
    assert numbers == [1, 2, 3, 4]


def test_null_city_sorts_last_and_joins_nothing(spark):
    rows = [
        weekly_row("2021-01-31", "p1p", 1, "Pediatricians", None, 3, 10, 1, 1, 1),
        weekly_row("2021-01-31", "p1p", 1, "Pediatricians", "Avon", 2, 10, 1, 1, 1),
    ]
    weekly = table(spark, "provider_weekly", rows)
    report = {r.reporting_city: r for r in ms.report_city_share(weekly).collect()}
    assert report[None].city_service_counts == 2 and report["Avon"].city_service_counts == 1
    assert report[None].r7_net_booked_appointments_p == 0
    assert report[None].r7_net_booked_appointments == 0
    cities = ms.provider_r7(weekly).collect()[0].r7_reporting_citys_count_p
    assert cities == 1


def test_unknown_type_uses_therapy_and_has_no_key(spark):
    row = weekly_row("2021-01-31", None, 5, "Surgeon", "Avon", 7, 9, 1, 1, 1)
    act = ms.provider_activity(table(spark, "provider_weekly", [row])).collect()[0]
    assert act.net_booked_appointments_p == 7
    roster = table(spark, "provider_roster", [
        {"doctor_id": 5, "doctor_type": "Surgeon", "first_name": "A", "last_name": "B"},
        {"doctor_id": 6, "doctor_type": None, "first_name": "A", "last_name": "B"},
    ])
    assert [r.doctor_user_id for r in ms.roster_display_keys(roster).collect()] == [None, None]


def test_display_name_strips_only_spaces(spark):
    # Made-up names for the test: a tab and a no-break space must stay.
    roster = table(spark, "provider_roster", [
        {"doctor_id": 1, "doctor_type": "Dentist", "first_name": "\tZoë ", "last_name": "Ng "},
    ])
    assert ms.roster_display_keys(roster).collect()[0].full_name == "\tZoë Ng "


def test_history_matches_report_at_each_anchor(spark, golden_weekly):
    hist = history.city_share_history(golden_weekly)
    anchors = sorted({r.anchor_week for r in hist.collect()})
    assert anchors == [D("2020-12-27"), D("2021-01-03"), D("2021-01-24"), D("2021-01-31")]
    from pyspark.sql import functions as F
    for w in anchors:
        upto = golden_weekly.where(F.col("reporting_week_ending") <= F.lit(w))
        want = ms.report_city_share(upto.withColumn("reporting_week_ending_table_max", F.lit(w)))
        got = hist.where(F.col("anchor_week") == F.lit(w)).drop("anchor_week")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_concentration_counts_a_renamed_provider_once_and_needs_no_recent_week(spark):
    old = "2021-01-10"
    rows = [
        weekly_row(old, "s1s", 1, "Surgeon", "Here", 30, 100, 0, 0, 10, name="Before"),
        weekly_row("2021-01-17", "s1s", 1, "Surgeon", "Here", 30, 100, 0, 0, 10, name="After"),
        weekly_row(old, "s2s", 2, "Surgeon", "Here", 40, 100, 0, 0, 20),
    ]
    got = ms.city_market_concentration(table(spark, "provider_weekly", rows)).collect()
    assert [(r.providers, r.r28_net_booked_appointments) for r in got] == [(2, 200)]
    assert got[0].r28_booked_share_hhi == pytest.approx(0.3**2 + 0.2**2)
    assert got[0].r28_top_booked_share == pytest.approx(0.3)
    assert got[0].r28_offer_share_hhi == pytest.approx(0.5)
