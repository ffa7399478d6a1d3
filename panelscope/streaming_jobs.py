"""Streaming jobs over a folder of tables, run until every arrived row is processed.

Each function takes ``(spark, base_dir)``, streams the event tables found in
``base_dir`` with an available-now trigger, keeps its tables in a new run
folder under the session's checkpoint directory and returns the kept result
as a DataFrame. A long-running deployment calls the ``start_*`` functions of
:mod:`panelscope.streaming` with its own paths and trigger instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelscope.plans import weekly_ops as wo
from panelscope.sources.sinks import work_dir
from panelscope.sources.tables import SCHEMAS, read_table
from panelscope.streaming import bookings as sb
from panelscope.streaming import scorecard as sc
from panelscope.streaming import views as sv
from panelscope.streaming.sources import read_stream
from panelscope.streaming.tables import read_latest


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def weekly_wait_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean waits kept current from the streamed schedule views."""
    run = _run_dir(spark, "weekly_wait_stream")
    wait = os.path.join(run, "weekly_wait")
    query = sv.start_weekly_wait(
        read_stream(spark, base_dir, "schedule_views"), wait, os.path.join(run, "_progress"), available_now=True
    )
    query.awaitTermination()
    kept = read_latest(spark, wait, sv.WAIT_TABLE_COLUMNS)
    return wo.weekly_wait(_no_views(spark)) if kept is None else kept


def _no_views(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS["schedule_views"])


def weekly_state_breaches_stream(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """Weekly counts of states above 72 hours, kept from the streamed views.

    The per-state means behind them are kept at ``state_path``, if given; read
    them with :func:`panelscope.streaming.tables.read_latest`.
    """
    run = _run_dir(spark, "weekly_state_breaches_stream")
    breaches = os.path.join(run, "breaches")
    query = sv.start_wait_tables(
        read_stream(spark, base_dir, "schedule_views"),
        os.path.join(run, "_progress"),
        state_path=state_path,
        breaches_path=breaches,
        available_now=True,
    )
    query.awaitTermination()
    kept = read_latest(spark, breaches, [wo.WEEK, *wo.BREACH_COLUMNS])
    return wo.weekly_wait_breaches(_no_views(spark)) if kept is None else kept


def bookings_current_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-bookings table kept from the streamed status log."""
    run = _run_dir(spark, "bookings_current_stream")
    current = os.path.join(run, "current")
    query = sb.start_current_bookings(
        read_stream(spark, base_dir, "bookings"), current, os.path.join(run, "_progress"), available_now=True
    )
    query.awaitTermination()
    return sb.read_current(spark, current)


def weekly_no_show_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly no-show rates kept current from the streamed status log."""
    run = _run_dir(spark, "weekly_no_show_stream")
    current = os.path.join(run, "current")
    query = sb.start_current_bookings(
        read_stream(spark, base_dir, "bookings"),
        current,
        os.path.join(run, "_progress"),
        available_now=True,
    )
    query.awaitTermination()
    return sb.read_rates(spark, current)


def weekly_ops_live(spark: SparkSession, base_dir: str, since: str = wo.DEFAULT_SINCE) -> DataFrame:
    """The weekly scorecard with views and bookings streamed and summaries read in batch."""
    run = _run_dir(spark, "weekly_ops_live")
    queries, refresh = sc.start_live_scorecard(
        spark,
        read_stream(spark, base_dir, "schedule_views"),
        read_stream(spark, base_dir, "bookings"),
        read_table(spark, base_dir, "slot_capacity"),
        read_table(spark, base_dir, "network_weekly"),
        read_table(spark, base_dir, "subscribers_weekly"),
        run,
        since,
        available_now=True,
    )
    for q in queries:
        q.awaitTermination()
    refresh()
    return sc.read_scorecard(spark, run)
