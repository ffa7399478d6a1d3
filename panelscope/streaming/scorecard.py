"""The weekly operations scorecard kept current from the view and booking streams.

Views and booking status rows stream in; capacity, network and subscriber
summaries are batch tables, reduced to their small weekly summaries once when
the job starts. After every micro-batch of either stream the scorecard is
rebuilt from the newest complete versions of the kept weekly tables (a few
hundred rows each) and written as a version of its own. Rebuilds are serialised
with a lock because the two streams' batches run concurrently in the same
application.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelscope.plans import weekly_ops as wo
from panelscope.sources.sinks import checkpointed
from panelscope.sources.tables import SCHEMAS
from panelscope.streaming import bookings as sb
from panelscope.streaming import views as sv
from panelscope.streaming.tables import latest_version, read_latest, write_version


@dataclass(frozen=True)
class LivePaths:
    """Where the live scorecard job keeps its tables and stream progress."""

    root: str

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)

    def progress(self, name: str) -> str:
        return os.path.join(self.root, "_progress", name)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def build_scorecard(
    spark: SparkSession,
    paths: LivePaths,
    capacity: DataFrame,
    network: DataFrame,
    members: DataFrame,
    since: str = wo.DEFAULT_SINCE,
) -> DataFrame:
    """The scorecard from the kept weekly tables and the batch summaries."""
    no_views = _empty(spark, "schedule_views")
    wait = read_latest(spark, paths.table("wait"), sv.WAIT_TABLE_COLUMNS)
    breaches = read_latest(spark, paths.table("breaches"), [wo.WEEK, *wo.BREACH_COLUMNS])
    return wo.scorecard_from(
        capacity,
        wo.weekly_wait(no_views) if wait is None else wait,
        wo.weekly_wait_breaches(no_views) if breaches is None else breaches,
        sb.read_rates(spark, paths.table("current")),
        network,
        members,
        since,
    )


def start_live_scorecard(
    spark: SparkSession,
    views: DataFrame,
    bookings: DataFrame,
    slots: DataFrame,
    network: DataFrame,
    subscribers: DataFrame,
    root: str,
    since: str = wo.DEFAULT_SINCE,
    available_now: bool = False,
) -> tuple[list[StreamingQuery], Callable[[], None]]:
    """Start the streams behind the live scorecard kept under ``root``.

    Returns the running queries and a function that rebuilds the scorecard
    table. A continuous run calls it after every micro-batch; with
    ``available_now`` the caller calls it once the streams have stopped.
    """
    paths = LivePaths(root)
    start = F.lit(since).cast("date")
    capacity = checkpointed(wo.weekly_capacity(slots.where(F.col(wo.WEEK) >= start)))
    net = checkpointed(wo.weekly_network(network.where(F.col("reporting_date_week") >= start)))
    members = checkpointed(wo.weekly_members(
        subscribers.where(F.col("reporting_date_week") >= F.date_sub(start, 6))))
    lock = threading.Lock()

    def refresh() -> None:
        with lock:
            card = build_scorecard(spark, paths, capacity, net, members, since)
            table = paths.table("scorecard")
            write_version(card, table, latest_version(spark, table) + 1)

    # A catch-up run (available-now trigger) rebuilds once, when the caller
    # calls the returned function after the streams stop; a continuous run
    # rebuilds after every micro-batch.
    after = None if available_now else refresh
    queries = [
        sv.start_wait_tables(
            views,
            paths.progress("views"),
            state_path=paths.table("state_wait"),
            breaches_path=paths.table("breaches"),
            wait_path=paths.table("wait"),
            available_now=available_now,
            after=after,
        ),
        sb.start_current_bookings(
            bookings, paths.table("current"), paths.progress("bookings"),
            available_now=available_now, after=after,
        ),
    ]
    return queries, refresh


def read_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The kept scorecard, newest week first."""
    columns = [wo.WEEK] + [c for c in _scorecard_columns(spark) if c != wo.WEEK]
    card = read_latest(spark, LivePaths(root).table("scorecard"), columns)
    return wo.newest_first(card, wo.WEEK)


def _scorecard_columns(spark: SparkSession) -> list[str]:
    empty = {t: _empty(spark, t) for t in SCHEMAS}
    return wo.report_weekly_ops(
        empty["slot_capacity"], empty["schedule_views"], empty["bookings"],
        empty["network_weekly"], empty["subscribers_weekly"],
    ).columns
