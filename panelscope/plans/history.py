"""Snapshot backfills: the share reports as they read at the end of every week.

For each distinct week W of ``provider_weekly``, a snapshot is the report
computed over only the rows dated on or before W, with W as the anchor. Rather
than one job per anchor, all anchors are computed in one distributed job: the
weekly inputs are pre-aggregated and checkpointed once (own sums per provider,
city and week; collapsed market figures per type, city and week), each weekly
row is paired with the anchors whose long window holds it (at most five for
weekly data) as it is read, and the report is computed with ``anchor_week``
as an extra key of every grouping, join and window.

Work therefore grows with (weekly rows x 5), not with (rows x anchors), and
the anchor list is never shipped to the driver except by
:func:`write_history`, which chunks it to make a backfill resumable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions import share_or_null, share_or_zero
from panelscope.operators.tables import attach_anchors
from panelscope.plans import market_share as ms
from panelscope.sources.sinks import merge_partitions

ANCHOR = "anchor_week"
_SCOPE = [ANCHOR]


def anchor_weeks(weekly: DataFrame) -> DataFrame:
    """Every distinct non-NULL reporting week, as ``anchor_week``."""
    return weekly.where(F.col(ms.WEEK).isNotNull()).select(F.col(ms.WEEK).alias(ANCHOR)).distinct()


def anchored_slice(weekly: DataFrame, anchors: DataFrame, bounded: bool = True) -> DataFrame:
    """Weekly provider-city rows paired with every anchor whose long window holds them.

    The rows are the report's window slice (own sums and collapsed market
    totals per week and provider-city group) over the whole history, each with
    ``anchor_week`` and its age from it (0..28 days); rows dated after an
    anchor never pair with it. With ``bounded`` (a given chunk of anchors),
    only weeks between the first anchor minus 28 days and the last anchor are
    read, a runtime partition filter on a week-partitioned table, so a chunk
    reads only its own weeks.
    The weekly rows are checkpointed once, before they are paired, and feed
    every branch of the report.
    """
    if bounded:
        first = anchors.agg(F.min(ANCHOR)).scalar()
        last = anchors.agg(F.max(ANCHOR)).scalar()
        weekly = weekly.where(
            (F.col(ms.WEEK) >= F.date_sub(first, ms.LONG_WINDOW_DAYS)) & (F.col(ms.WEEK) <= last)
        )
    base = weekly.select(ms.WEEK, *ms.PROVIDER_CITY_KEYS, *ms.chosen_measures(weekly))
    per_week = base.groupBy(ms.WEEK, *ms.PROVIDER_CITY_KEYS).agg(
        *[F.sum(m).alias(m) for m in ms.OWN_MEASURES],
        F.max(ms.BOOKED).alias(ms.BOOKED),
        F.max(ms.INITIAL).alias(ms.INITIAL),
    )
    dates = ms.materialize(anchors.select(ANCHOR))
    paired = attach_anchors(ms.materialize(per_week), ms.WEEK, dates, ANCHOR, ms.LONG_WINDOW_DAYS)
    return paired.withColumn(ms.AGE, F.datediff(F.col(ANCHOR), F.col(ms.WEEK)))


def city_share_history(weekly: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """The city share report for every anchor week, keyed by ``anchor_week``.

    ``anchors`` (one ``anchor_week`` date column) restricts the backfill to
    those weeks; by default every distinct week of ``weekly`` is an anchor.
    """
    rows = anchored_slice(weekly, anchor_weeks(weekly) if anchors is None else anchors, anchors is not None)
    return ms.city_share_from(rows, ms.market_by_week(rows, [ANCHOR, ms.WEEK, ms.AGE]), _SCOPE)


def provider_share_history(
    weekly: DataFrame, roster: DataFrame, anchors: DataFrame | None = None
) -> DataFrame:
    """The provider share report for every anchor week, against the current roster."""
    rows = anchored_slice(weekly, anchor_weeks(weekly) if anchors is None else anchors, anchors is not None)
    return ms.provider_share_from(
        rows, ms.market_by_week(rows, [ANCHOR, ms.WEEK, ms.AGE]), roster, _SCOPE
    )


def provider_share_trend(snapshots: DataFrame) -> DataFrame:
    """Long-window shares per provider and city in every snapshot, and their change from a week before.

    ``snapshots`` is the city share history. A renamed provider stays one
    series. Changes are NULL where the week before has no row or no share.
    """
    series = [ms.USER, ms.DTYPE, ms.CITY]
    long = [c for c in ms.CITY_SHARE_COLUMNS if c.startswith("r28_")]
    own = {m: F.sum(f"r28_{m}").alias(m) for m in (ms.BOOKED_P, ms.OFFERED_P)}
    market = {m: F.max(f"r28_{m}").alias(m) for m in (ms.BOOKED, ms.OFFERED)}
    volumes = snapshots.select(ANCHOR, *series, ms.NAME, *long).distinct().groupBy(ANCHOR, *series).agg(
        *own.values(), *market.values())
    booked, offered = "r28_net_booked_appointments_share", "r28_net_offers_from_total_offers_share"
    shares = volumes.select(ANCHOR, *series, share_or_zero(ms.BOOKED_P, ms.BOOKED).alias(booked),
                            share_or_null(ms.OFFERED_P, ms.OFFERED).alias(offered))
    before = Window.partitionBy(*series).orderBy(ANCHOR)
    follows = F.lag(ANCHOR).over(before) == F.date_sub(ANCHOR, 7)
    change = lambda share: F.when(follows, F.col(share) - F.lag(share).over(before)).alias(f"{share}_change")
    return shares.select(ANCHOR, *series, booked, change(booked), offered, change(offered))


def _chunks(items: list, size: int) -> Iterator[list]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def write_history(
    build: Callable[[DataFrame], DataFrame],
    anchors: DataFrame,
    path: str,
    anchors_per_job: int = 26,
    redo: bool = False,
) -> int:
    """Backfill a snapshot history into ``path``, one partition per anchor week.

    ``build`` maps a DataFrame of anchors to their report rows (for example
    ``lambda a: city_share_history(weekly, a)``). Anchors whose partition
    already exists are skipped unless ``redo`` is set, so a stopped backfill
    resumes where it was; each chunk of ``anchors_per_job`` anchors is one job
    that replaces only its own partitions. Only the list of anchor dates (one
    per calendar week) reaches the driver. Returns the number of anchors built.
    """
    spark = anchors.sparkSession
    todo = anchors.select(ANCHOR).distinct()
    if not redo:
        try:
            done = spark.read.parquet(path).select(ANCHOR).distinct()
            todo = todo.join(done, on=ANCHOR, how="left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    weeks = sorted(r[0] for r in todo.collect())
    for chunk in _chunks(weeks, anchors_per_job):
        chunk_df = spark.createDataFrame([(w,) for w in chunk], f"{ANCHOR} date")
        merge_partitions(build(chunk_df), path, [ANCHOR])
    return len(weeks)
