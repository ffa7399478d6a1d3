"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelscope.operators import relational as R
from panelscope.operators.tables import attach_anchors, latest_per_key, number_rows, running_count

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.sampled_from(["a", "b", None])


def _order(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)
cities = st.sampled_from(["X", "Y", "Z", "y", None])


@SLOW
@given(st.lists(st.tuples(keys, cities), min_size=0, max_size=25))
def test_running_count_equals_range_frame_count(spark, rows):
    df = spark.createDataFrame(rows, "k string, c string")
    got = sorted((tuple(r) for r in running_count(df, ["k"], "c", "n").collect()), key=_order)

    def le(a, b):  # NULLs sort last
        return b is None or (a is not None and a <= b)

    want = sorted(((k, c, sum(1 for k2, c2 in rows if k2 == k and le(c2, c))) for k, c in rows), key=_order)
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5), st.text("ab", max_size=2)), max_size=25))
def test_latest_per_key_keeps_greatest_version(spark, rows):
    # Rows tying on (key, version) are made identical, as copies are.
    first = {}
    for k, v, x in rows:
        first.setdefault((k, v), x)
    rows = [(k, v, first[(k, v)]) for k, v, _ in rows]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect())
    best = {}
    for k, v, x in rows:
        if k not in best or v > best[k][0]:
            best[k] = (v, x)
    assert got == sorted((k, v, x) for k, (v, x) in best.items())


@SLOW
@given(
    st.lists(st.integers(-40, 400), min_size=1, max_size=20),
    st.lists(st.integers(-40, 400), min_size=1, max_size=8, unique=True),
)
def test_anchor_join_equals_range_join(spark, days, anchors):
    base = dt.date(1969, 12, 1)
    rows = [(i, base + dt.timedelta(d)) for i, d in enumerate(days)]
    anc = [(base + dt.timedelta(a),) for a in anchors]
    got = attach_anchors(
        spark.createDataFrame(rows, "i long, d date"), "d", spark.createDataFrame(anc, "w date"), "w", 28
    )
    want = sorted((i, d, w) for (i, d), (w,) in itertools.product(rows, anc) if 0 <= (w - d).days <= 28)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_number_rows_runs_without_gaps(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "a")], "k long, c string")
    got = sorted((tuple(r) for r in number_rows(df, ["k"], ["c"], "n").collect()), key=_order)
    assert got == [(1, "a", 1), (1, "b", 2), (1, None, 3), (2, "a", 1)]


def test_sum_repeated_totals_counts_equal_totals_in_two_groups(spark):
    df = spark.createDataFrame(
        [("w1", "m", 10, 1), ("w1", "m", 10, 2), ("w2", "m", 10, 3)], "w string, m string, t long, a long"
    )
    got = R.sum_repeated_totals(df, ["w", "m"], ["m"], ["t"], ["a"]).collect()[0]
    assert (got.t, got.a) == (20, 6)


def test_segment_aggregates_and_rates(spark):
    df = spark.createDataFrame(
        [("w", "x", 1.0, 1, 2), ("w", "y", 3.0, None, 2), ("w", "x", None, 5, 0)],
        "w string, s string, v double, a long, b long",
    )
    segs = {"x": F.col("s") == "x", "z": F.col("s") == "z"}
    total = R.segment_sum(df, ["w"], segs, "v").collect()[0]
    assert (total.x, total.z) == (1.0, None)
    mean = R.segment_avg(df, ["w"], segs, "v").collect()[0]
    assert mean.x == 1.0
    rate = R.event_rate(df, ["w"], {"r": (F.col("s") == "y", F.col("s").isNotNull())}).collect()[0]
    assert rate.r == pytest.approx(1 / 3)
    net = R.net_of_sums(df, ["w"], {"n": [(1, F.lit(True), "a"), (-1, F.lit(True), "b")]}).collect()[0]
    assert net.n == 6 - 4
    both = R.net_of_sums(df, ["w"], {"n": [(1, F.col("s") == "x", "b"), (1, F.col("s") == "y", "b")]}).collect()[0]
    assert both.n == 4
    util = R.ratio_of_sums(df, ["w"], {"u": F.col("s") == "x"}, "a", "b").collect()[0]
    assert util.u == 3.0
    breaches = R.count_breaches(df, ["w"], "s", {"n": "v"}, 2.0).collect()[0]
    assert breaches.n == 1
    per_head = R.nonzero_max_per_head(df, ["w"], "v", "a", F.col("s") == "x", "h").collect()[0]
    assert per_head.h == 3.0 / 6


def test_row_level_helpers(spark):
    df = spark.createDataFrame(
        [(" Ann ", "Lee", "Dentist", 7, None, dt.datetime(2021, 1, 10, 23, 59))],
        "f string, l string, t string, i long, m long, ts timestamp_ntz",
    )
    out = R.zero_fill(R.typed_key(R.display_name(df, "f", "l", "name"), "t", "i", "key"), ["m"])
    row = R.bucket_week_ending(R.shift_period(R.normalize_dates(out, ["ts"]), "ts", "end"), "ts", "week").collect()[0]
    assert (row.name, row.key, row.m) == ("Ann Lee", "d7d", 0)
    assert row.ts == dt.date(2021, 1, 10) and row.end == dt.date(2021, 1, 16) and row.week == dt.date(2021, 1, 10)
    hours = R.slots_to_hours(spark.createDataFrame([(16777217,)], "s long"), ["s"]).collect()[0]
    assert hours.s == 16777217 / 4


def test_projection_switching_and_flags(spark):
    df = spark.createDataFrame([("P", 1, 2, "2021-01-03"), (None, 3, 4, "2021-01-31")], "t string, a long, b long, d string")
    df = R.normalize_dates(df, ["d"])
    switched = R.switch_measures(df, F.col("t") == "P", {"m": ("a", "b")})
    aged = R.age_from_anchor(switched, "d", F.lit(dt.date(2021, 1, 31)), "age")
    flagged = R.flag_segments(aged, {"is_p": F.col("t") == "P"})
    out = R.project_columns(flagged, {"value": "m", "days": "age", "flag": "is_p"}).collect()
    assert [tuple(r) for r in out] == [(1, 28, True), (4, 0, None)]
    assert R.trailing_window(aged, "age", 6).count() == 1
    assert R.since_date(aged, "d", "2021-01-10").count() == 1


def test_roster_joins_and_distinct_counts(spark):
    roster = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id long, t string")
    need = spark.createDataFrame([(1, "x", 10), (3, None, 30)], "id long, t string, r long")
    opt = spark.createDataFrame([(1, "x", 5), (1, "x", 6)], "id long, t string, o long")
    got = sorted(tuple(r) for r in R.active_roster(roster, opt, need, ["id", "t"]).collect())
    assert got == [(1, "x", 10, 5), (1, "x", 10, 6)]
    cities = spark.createDataFrame([("a", "X"), ("a", "X "), ("a", None), ("a", "X")], "k string, c string")
    assert R.count_distinct_by(cities, ["k"], "c", "n").collect()[0].n == 2


@SLOW
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 30)), max_size=60))
def test_number_rows_with_a_hot_group_equals_sorting(spark, rows):
    # Most rows share one group, as a dominant key would.
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted((tuple(r) for r in number_rows(df, ["k"], ["v"], "n").collect()), key=_order)
    want = []
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k)
        want += [(k, v, i + 1) for i, v in enumerate(vals)]
    assert got == sorted(want, key=_order)
