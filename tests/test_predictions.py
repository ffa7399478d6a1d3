"""Forecasts, no-show chances, breaks and percentiles: what they keep to where no SQL states the result."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscope import jobs
from panelscope.plans import demand_forecast, market_breaks, no_show_risk as risk, wait_percentiles as waits
from panelscope.plans.weekly_ops import WEEK, bookings_current
from panelscope.sources.tables import read_table
from tests.builders import table


def settled(status: str | None) -> bool:
    return status not in (None, "scheduled")


@pytest.fixture(scope="module")
def current(spark, data_dir):
    return bookings_current(read_table(spark, os.path.join(data_dir, "sf0.1"), "bookings")).persist()


def test_no_show_chances_are_no_worse_than_the_overall_share(spark, data_dir, current):
    rows = {r.booking_id: r for r in current.collect()}
    start = max(r.booking_start_date_utc for r in rows.values()) - dt.timedelta(days=28)
    got = {r.booking_id: r.no_show_probability for r in jobs.no_show_risk(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert got.keys() == {i for i, r in rows.items() if r.booking_start_date_utc > start}
    assert all(0 <= p <= 1 for p in got.values())
    rate = np.mean([r.status == "no-showed" for i, r in rows.items() if i not in got and settled(r.status)])
    scored = [(p, rows[i].status == "no-showed") for i, p in got.items() if settled(rows[i].status)]
    error = lambda guess: np.mean([(guess(p) - missed) ** 2 for p, missed in scored])
    assert error(lambda p: p) <= 1.05 * error(lambda p: rate)


def test_later_statuses_change_no_chance_and_a_stored_model_scores_alike(spark, current, scratch):
    late = F.col("booking_start_date_utc") > risk.scoring_start(current)
    changed = current.withColumn("status", F.when(late, "no-showed").otherwise(F.col("status")))
    model = risk.fit_no_show_model(current)
    model.save(f"{scratch}/no-show-model")
    stored = risk.NoShowModel.load(spark, f"{scratch}/no-show-model")
    a, b, c = ({r.booking_id: r.no_show_probability for r in risk.no_show_risk(x, m).collect()}
               for x, m in ((current, model), (changed, risk.fit_no_show_model(changed)), (current, stored)))
    assert a.keys() == b.keys() == c.keys()
    assert max(abs(a[i] - b[i]) + abs(a[i] - c[i]) for i in a) < 1e-6


def test_patients_who_often_miss_are_likelier_to_miss_again(spark):
    """The bookings are made up for the test: patient 1 misses most, patient 2 none."""
    start = dt.datetime(2023, 1, 2, 9)
    rows = [{"booking_id": 1000 * p + n, "booking_start_date_utc": start + dt.timedelta(days=n), "doctor_id": 5, "subscriber_id": p,
             "status": "no-showed" if p == 1 and n % 5 else "completed", "updated_at": start} for p in (1, 2) for n in range(330)]
    made_up = table(spark, "bookings", rows)
    found = risk.no_show_risk(made_up, risk.fit_no_show_model(made_up)).groupBy("subscriber_id").agg(F.avg("no_show_probability")).collect()
    chance = dict(map(tuple, found))
    assert chance[1] > 0.6 and chance[2] < 0.2
    alike = made_up.withColumn("status", F.lit("completed"))
    assert {r.no_show_probability for r in risk.no_show_risk(alike, risk.fit_no_show_model(alike)).collect()} == {0.0}
    assert risk.no_show_risk(made_up.limit(0), risk.fit_no_show_model(made_up.limit(0))).count() == 0


def test_later_weeks_change_no_forecast(spark, data_dir):
    weekly = read_table(spark, os.path.join(data_dir, "sf0.01"), "provider_weekly")
    got = demand_forecast.market_demand_forecast(weekly).collect()
    first = min(r.origin_week for r in got)
    counts = [c for c, kind in weekly.dtypes if kind == "bigint" and c != "doctor_id"]
    changed = weekly.withColumns({c: F.when(F.col(WEEK) > F.lit(first), 7 * F.col(c) + 100).otherwise(F.col(c)) for c in counts})
    again = demand_forecast.market_demand_forecast(changed).collect()
    backtest = lambda rows: {r[:4]: round(r.booked_forecast, 6) for r in rows if r.origin_week == first}
    assert backtest(got) == backtest(again) and backtest(got)


def test_backtest_beats_repeating_the_last_week(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    last = {r[:3]: r[3] for r in jobs.market_weekly_totals(spark, base).select(
        WEEK, "doctor_type", "reporting_city", "net_booked_appointments").collect()}
    rows = [r for r in jobs.market_demand_forecast(spark, base).collect() if r.booked_actual is not None]
    naive = sum(abs(last[(r.origin_week, r.doctor_type, r.reporting_city)] - r.booked_actual) for r in rows)
    assert len(rows) >= 100 and sum(abs(r.booked_forecast - r.booked_actual) for r in rows) < naive


def test_breaks_are_the_cheapest_split():
    draw = np.random.default_rng(4)
    for n in (7, 8, 11, 14, 16):
        for _ in range(8):
            values = draw.normal(0, 1, n) + 4 * (np.arange(n) > draw.integers(0, n)) + 1e6
            cut = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
            cost = lambda cuts: cut * len(cuts) + sum(((x - x.mean()) ** 2).sum() for x in np.split(values, cuts))
            splits = [c for k in range(4) for c in itertools.combinations(range(1, n), k)
                      if not k or min(np.diff([0, *c, n])) >= 4]
            assert cost(market_breaks.level_starts(values)) == pytest.approx(min(map(cost, splits)))
    assert market_breaks.level_starts(np.full(50, 3.0)) == []


def test_planted_market_break(spark, data_dir):
    weekly = read_table(spark, os.path.join(data_dir, "sf0.01"), "provider_weekly")
    weeks = [dt.date(2022, 1, 2) + dt.timedelta(days=7 * n) for n in range(60)]
    rows = [{WEEK: w, "reporting_week_ending_table_max": weeks[-1], "doctor_type": t, "reporting_city": "Here",
             "net_booked_appointments_therapy": 100 + n % 3 + (40 if n >= 30 and t else 0)} for n, w in enumerate(weeks) for t in ("Dentist", None)]
    found = market_breaks.market_breaks(table(spark, "provider_weekly", rows)).collect()
    assert [tuple(r) for r in found] == [("Dentist", "Here", weeks[30], 101.0, 141.0)]
    assert market_breaks.market_breaks(weekly.limit(0)).count() == 0


@pytest.mark.parametrize("keys", [[WEEK, "booking_state"], ["booking_state"]])
def test_percentile_ranks(spark, data_dir, keys):
    base = os.path.join(data_dir, "sf0.1")
    views = read_table(spark, base, "schedule_views")
    hours = defaultdict(list)
    for r in jobs.schedule_views_landed(spark, base).select(*keys, "hours_from_schedule_viewed_to_next_available").dropna(
            subset=["hours_from_schedule_viewed_to_next_available"]).collect():
        hours[r[:-1]].append(r[-1])
    got = {r[:len(keys)]: r[len(keys):] for r in waits.wait_percentiles(waits.wait_summaries(views), keys).collect()}
    assert got.keys() == hours.keys()
    for key, (count, median, p90) in got.items():
        values = np.array(hours[key])
        assert count == len(values)
        assert (values <= median).mean() >= 0.49 and (values >= median).mean() >= 0.49
        assert (values <= p90).mean() >= 0.89 and (values >= p90).mean() >= 0.09
