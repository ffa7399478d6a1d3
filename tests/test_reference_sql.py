"""Every batch job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from panelscope import jobs
from panelscope.plans import weekly_ops_sql as wsql
from tests.compare import assert_matches_sql


def test_scorecard_with_early_cutoff(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    df = jobs.report_weekly_ops(spark, base, since="2020-09-01")
    assert_matches_sql(df, base, wsql.weekly_ops_report_sql("2020-09-01"), ordered=True)
