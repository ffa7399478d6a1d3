"""Properties of the share reports on the odd tables and on random made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelscope.plans import market_share as ms
from panelscope.sources.tables import read_table
from tests.builders import table, weekly_row
from tests.compare import assert_same_rows, rows_of_spark

WEEKS = ["2021-01-03", "2021-01-10", "2021-01-17", "2021-01-24", "2021-01-31", "2021-02-07"]


def test_report_ignores_row_order_and_partitioning(spark, data_dir):
    weekly = read_table(spark, os.path.join(data_dir, "odd"), "provider_weekly")
    shuffled = weekly.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert_same_rows(rows_of_spark(ms.report_city_share(shuffled)), rows_of_spark(ms.report_city_share(weekly)))
    roster = read_table(spark, os.path.join(data_dir, "odd"), "provider_roster")
    assert_same_rows(
        rows_of_spark(ms.report_provider_share(shuffled, roster.repartition(5))),
        rows_of_spark(ms.report_provider_share(weekly, roster)),
    )


provider = st.tuples(st.integers(1, 4), st.sampled_from(["Pediatricians", "Dentist"]), st.sampled_from(["Avon", "Bray"]))
row = st.tuples(st.sampled_from(WEEKS), provider, st.integers(0, 9), st.integers(0, 9))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=20))
def test_non_negative_volumes_and_offer_shares(spark, rows):
    built = [
        weekly_row(w, f"u{i}", i, t, c, b, 100, b, 100, o, table_max="2021-01-31")
        for w, (i, t, c), b, o in rows
    ]
    report = ms.report_city_share(table(spark, "provider_weekly", built)).collect()
    per_market = defaultdict(float)
    defined = set()
    for r in report:
        assert 0 <= r.r7_net_booked_appointments_p <= r.r28_net_booked_appointments_p
        if r.r28_net_offers_from_total_offers_share is not None:
            per_market[(r.doctor_type, r.reporting_city)] += r.r28_net_offers_from_total_offers_share
            defined.add((r.doctor_type, r.reporting_city))
    for market in defined:
        assert abs(per_market[market] - 1.0) < 1e-9
