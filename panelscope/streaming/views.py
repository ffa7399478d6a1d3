"""Weekly waits and state breaches, kept current from the schedule view stream.

No streaming state is held. Each micro-batch adds the ids of the views it
brings to a log, partitioned by week. A copy has the event time of its view, so only the
ids stored for the batch's own weeks are read to tell copies from new views,
however late they come. No watermark is involved and no late view is dropped.

What the new views add is merged into a small table of one row per (week,
booking state): for each wait segment, the sum of hours and the number of views
with hours. From it the per-state means, the weekly means and the weekly breach
counts are rebuilt, each as a new version. A count can therefore go down as
well as up when late views move a state's mean.

Ids and sums lie beside the stream's progress and carry its batch numbers. A
batch that is run again after a stop starts from what earlier batches left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelscope.functions.columns import week_ending
from panelscope.plans.weekly_ops import (
    SEGMENT,
    STATE,
    VIEW_TIME,
    WAIT_COLUMNS,
    WAIT_HOURS,
    WEEK,
    segment_code,
    segment_sums,
    state_means,
    wait_breaches,
    weekly_means,
)
from panelscope.sources.sinks import checkpointed, in_partitions
from panelscope.streaming.tables import append_log, read_latest, read_log, write_version

WAIT_TABLE_COLUMNS = [WEEK, *WAIT_COLUMNS]
STATE_TABLE_COLUMNS = [WEEK, STATE, *WAIT_COLUMNS]
_SEEN = f"view_id long, {WEEK} date"


def merge_views(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Merge views into the table at ``path`` as batch ``batch_id``; returns all (week, state) segment sums."""
    spark = batch.sparkSession
    rows = checkpointed(
        batch.select("view_id", week_ending(VIEW_TIME).alias(WEEK), STATE, segment_code().alias(SEGMENT), WAIT_HOURS)
        .dropDuplicates(["view_id"]))
    new = rows
    stored = read_log(spark, f"{path}/seen", _SEEN, batch_id)
    if stored is not None:
        # One value per calendar week, named in the scan's filter.
        weeks = [row[0] for row in rows.select(WEEK).distinct().collect()]
        new = checkpointed(rows.join(in_partitions(stored, WEEK, weeks).select("view_id"), "view_id", "left_anti"))
    append_log(new.select("view_id", WEEK), f"{path}/seen", _SEEN, WEEK, batch_id)
    sums = segment_sums(new, [WEEK, STATE])
    before = read_latest(spark, f"{path}/sums", sums.columns, before=batch_id)
    if before is not None:
        added = [c for c in sums.columns if c not in (WEEK, STATE)]
        sums = before.unionByName(sums).groupBy(WEEK, STATE).agg(*[F.sum(c).alias(c) for c in added])
    sums = checkpointed(sums)
    write_version(sums, f"{path}/sums", batch_id)
    return sums


def wait_tables_sink(
    kept_path: str,
    state_path: str | None = None,
    breaches_path: str | None = None,
    wait_path: str | None = None,
    after: Callable[[], None] | None = None,
):
    """``foreachBatch`` sink that merges views at ``kept_path`` and rebuilds the tables whose paths are given."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = merge_views(batch, kept_path, batch_id)
        means = state_means(sums)
        if state_path is not None:
            write_version(means, state_path, batch_id)
        if breaches_path is not None:
            write_version(wait_breaches(means), breaches_path, batch_id)
        if wait_path is not None:
            write_version(weekly_means(sums), wait_path, batch_id)
        if after is not None:
            after()

    return sink


def start_wait_tables(
    views: DataFrame,
    checkpoint: str,
    state_path: str | None = None,
    breaches_path: str | None = None,
    wait_path: str | None = None,
    available_now: bool = False,
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start the stream keeping per-state means, breach counts and weekly means."""
    sink = wait_tables_sink(f"{checkpoint}/views", state_path, breaches_path, wait_path, after)
    writer = views.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_weekly_wait(
    views: DataFrame,
    wait_path: str,
    checkpoint: str,
    available_now: bool = False,
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the weekly mean waits at ``wait_path``."""
    return start_wait_tables(views, checkpoint, wait_path=wait_path, available_now=available_now, after=after)
