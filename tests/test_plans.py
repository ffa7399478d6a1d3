"""Physical plans: no Python evaluation, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import os
import re

import pytest

from panelscope import jobs

REPORTS = ["report_city_share", "report_provider_share", "report_weekly_ops",
           "city_share_snapshot_history", "provider_share_snapshot_history", "weekly_no_show"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def checkpoints(monkeypatch):
    """The plans of all that the reports checkpoint while they are built."""
    from panelscope.operators import tables
    from panelscope.plans import market_share, weekly_ops
    from panelscope.sources import sinks

    plans, write = [], sinks.checkpointed

    def recorded(df):
        plans.append(_plan(df))
        return write(df)

    for module in (tables, market_share, weekly_ops):
        monkeypatch.setattr(module, "checkpointed", recorded)
    return plans


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_nodes(spark, data_dir, name, checkpoints):
    last = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    plan = "\n".join([*checkpoints, last])
    assert "FileScan parquet" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scorecard_scans_are_pruned_and_bounded(spark, data_dir):
    from panelscope.plans import weekly_ops as wo
    from panelscope.sources.tables import read_table

    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.report_weekly_ops(spark, base))
    assert "client_info" not in plan
    assert "GreaterThanOrEqual(reporting_week_ending,2021-01-01)" in plan
    # The views are scanned in the checkpointed per-state sums; that scan is bounded too.
    views_plan = _plan(wo.view_segment_sums(wo.recent_views(read_table(spark, base, "schedule_views"))))
    assert "client_info" not in views_plan
    assert "GreaterThanOrEqual(schedule_viewed_event_date_utc" in views_plan


@pytest.mark.parametrize("name, table", [
    ("report_city_share", "provider_weekly"), ("report_provider_share", "provider_weekly"), ("report_weekly_ops", "schedule_views")])
def test_reports_read_their_largest_table_once(spark, data_dir, name, table, checkpoints):
    """Scans of the week column alone, which find the newest week, don't count."""
    last = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    scans = {line[line.index("FileScan"):] for plan in (*checkpoints, last) for line in plan.split("\n")
             if "FileScan" in line and f"{table}.parquet" in line and not re.search(r"ReadSchema: struct<\w+:date>", line)}
    assert len(scans) == 1, scans


def test_history_shuffles_no_row_once_for_each_anchor(spark, data_dir):
    """Also where Spark doesn't take the anchors for small by itself."""
    from panelscope.plans import history
    from panelscope.sources.tables import read_table

    weekly = read_table(spark, os.path.join(data_dir, "sf0.001"), "provider_weekly")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(history.anchored_slice(weekly, history.anchor_weeks(weekly), bounded=False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_anchor_prunes_week_partitions_of_the_kept_table(spark, data_dir):
    import tempfile

    from panelscope.plans import market_share as ms
    from panelscope.plans import provider_loads
    from panelscope.sources.tables import read_table
    from tests.compare import assert_same_rows, rows_of_spark

    base = os.path.join(data_dir, "odd")
    kept_dir = tempfile.mkdtemp(prefix="kept-")
    lines = read_table(spark, base, "provider_weekly_loads")
    provider_loads.merge_load(spark, lines, os.path.join(kept_dir, "provider_weekly.parquet"))
    kept = read_table(spark, kept_dir, "provider_weekly")
    plan = ms.window_slice(ms.provider_activity(kept))._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "doctor_user_id" in line][0]
    assert "PartitionFilters: [isnotnull(reporting_week_ending" in scan and "datediff(" in scan
    assert_same_rows(
        rows_of_spark(ms.report_city_share(kept)),
        rows_of_spark(ms.report_city_share(provider_loads.provider_weekly_upsert(lines))),
    )


def test_known_anchor_reaches_the_scan_and_changes_nothing(spark, data_dir):
    from panelscope.plans import market_share as ms
    from panelscope.sources.tables import read_table
    from tests.compare import assert_same_rows, rows_of_spark

    weekly = read_table(spark, os.path.join(data_dir, "odd"), "provider_weekly")
    anchor = weekly.select(ms.anchor_week(weekly)).first()[0]
    plan = ms.window_slice(ms.recent_activity(weekly, anchor))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(reporting_week_ending," in plan
    assert_same_rows(rows_of_spark(ms.report_city_share(weekly, anchor)), rows_of_spark(ms.report_city_share(weekly)))
