"""Each single-operator job equals its reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from panelscope import operator_jobs as oj
from panelscope import operator_jobs_sql as osql
from tests.compare import assert_matches_sql

NAMES = [
    "scan_table", "project_columns", "switch_measures", "age_from_anchor", "trailing_window", "since_date",
    "flag_segments", "join_matched", "join_optional", "attach_totals", "active_roster", "align_on_spine",
    "sum_by", "latest_period", "sum_repeated_totals", "count_distinct_by", "segment_sum", "segment_avg",
    "count_breaches", "nonzero_max_per_head", "ratio_of_sums", "event_rate", "net_of_sums", "running_count",
    "number_rows", "newest_first", "normalize_dates", "bucket_week_ending", "shift_period", "zero_fill",
    "share_or_zero", "share_or_null", "slots_to_hours", "display_name", "typed_key",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_operator_job_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    sql = getattr(osql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(oj, name)(spark, base), base, sql, ordered=(name == "newest_first"))
