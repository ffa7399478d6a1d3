"""Current bookings and weekly no-show rates, kept from the status-log stream.

The table of current bookings is stored by the reporting week of each booking's
start. A micro-batch reduces its rows to the newest per booking and finds the
weeks they touch: where they start now, and where an earlier version may be
stored. An index of booking ids and weeks tells that. It is split by a hash of
the id, and a batch reads the parts of its own bookings. The touched weeks are
merged, the newer ``updated_at`` winning, and written to a new folder named for
the batch. A small list of all weeks is written last. It says in which batch's
folder each week lies now and holds the week's no-show counts, so the bookings
and their rates change together.

Stored files are never replaced. A batch that is run again after a stop starts
from the weeks as they were before it, and gives the same result. No watermark
is involved: a final row arriving weeks late still replaces its booking's
earlier state. Batch numbers are those of one stream, so a stream that starts
over with new progress needs a new table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelscope.functions.columns import week_ending
from panelscope.operators.tables import latest_per_key
from panelscope.plans.weekly_ops import (
    BOOKING_COLUMNS,
    NO_SHOW_COUNTS,
    WEEK,
    booking_flags,
    no_show_counts,
    rates_from_counts,
    weekly_no_show,
)
from panelscope.sources.sinks import checkpointed, clustered, in_partitions
from panelscope.sources.tables import SCHEMAS
from panelscope.streaming.tables import append_log, latest_version, read_latest, read_log, write_version

START_WEEK = "start_week"
_BATCH, _PART = "batch", "part"
#: Parts of the index of booking ids.
INDEX_PARTS = 256
_INDEX = f"booking_id long, {START_WEEK} date, {_PART} int"


def _weeks(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Every stored week with the batch that wrote it last and its no-show counts."""
    return read_latest(spark, f"{path}/weeks", [WEEK, *NO_SHOW_COUNTS, _BATCH], before)


def _indexed(bookings: DataFrame) -> DataFrame:
    return bookings.select("booking_id", START_WEEK, F.pmod(F.hash("booking_id"), F.lit(INDEX_PARTS)).alias(_PART))


def earlier_weeks(incoming: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """The start weeks of earlier versions of ``incoming`` bookings; None for the first batch.

    Reads the parts of the index that the bookings fall into.
    """
    index = read_log(incoming.sparkSession, f"{path}/index", _INDEX, batch_id)
    if index is None:
        return None
    # At most INDEX_PARTS numbers, named in the scan's filter.
    parts = [row[0] for row in _indexed(incoming).select(_PART).distinct().collect()]
    found = in_partitions(index, _PART, parts).join(incoming.select("booking_id"), "booking_id", "left_semi")
    return found.select(START_WEEK).distinct()


def _stored(spark: SparkSession, path: str, weeks: Sequence[Row]) -> DataFrame | None:
    """The stored bookings of ``weeks``, with their start week; None if there are none."""
    folders = [f"{path}/rows/{_BATCH}={w[_BATCH]}/{START_WEEK}={w[WEEK]}" for w in weeks if w["all_bookings"]]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*folders)
    return rows.select(*BOOKING_COLUMNS, F.col(START_WEEK).cast("date").alias(START_WEEK))


def merge_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge status rows into the table at ``path`` as batch ``batch_id``."""
    spark = batch.sparkSession
    incoming = checkpointed(latest_per_key(batch.select(*BOOKING_COLUMNS), "booking_id", "updated_at")
                            .withColumn(START_WEEK, week_ending("booking_start_date_utc")))
    before = _weeks(spark, path, batch_id)
    # One row per calendar week.
    weeks = [] if before is None else before.collect()
    touched = {row[0] for row in incoming.select(START_WEEK).distinct().collect()}
    earlier = earlier_weeks(incoming, path, batch_id)
    if earlier is not None:
        touched |= {row[0] for row in earlier.collect()}
    rows, kept = incoming, _stored(spark, path, [w for w in weeks if w[WEEK] in touched])
    if kept is not None:
        rows = kept.unionByName(incoming)
    merged = latest_per_key(rows, "booking_id", "updated_at").select(*BOOKING_COLUMNS, START_WEEK)
    folder = f"{path}/rows/{_BATCH}={batch_id}"
    clustered(merged, [START_WEEK]).write.mode("overwrite").partitionBy(START_WEEK).parquet(folder)
    written = spark.read.schema(merged.schema).parquet(folder)
    counts = no_show_counts(booking_flags(written), [WEEK])
    append_log(_indexed(incoming), f"{path}/index", _INDEX, _PART, batch_id)
    # A week whose last booking moved away is listed with counts of 0.
    listed = spark.createDataFrame([(w,) for w in sorted(touched)], f"{WEEK} date").join(counts, WEEK, "left").select(
        WEEK, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in NO_SHOW_COUNTS], F.lit(batch_id).cast("long").alias(_BATCH))
    if before is not None:
        listed = listed.unionByName(before.join(listed.select(WEEK), WEEK, "left_anti"))
    write_version(listed, f"{path}/weeks", batch_id)


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after the last batch merged into the table at ``path``."""
    return latest_version(spark, f"{path}/weeks") + 1


def current_bookings_sink(path: str, after: Callable[[], None] | None = None):
    """``foreachBatch`` sink that keeps the current bookings and weekly no-show counts at ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, path, batch_id)
        if after is not None:
            after()

    return sink


def start_current_bookings(
    bookings: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start the stream that merges the status log into the table at ``path``."""
    writer = bookings.writeStream.foreachBatch(current_bookings_sink(path, after)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current bookings, one row each."""
    weeks = _weeks(spark, path)
    rows = None if weeks is None else _stored(spark, path, weeks.collect())
    return spark.createDataFrame([], SCHEMAS["bookings"]).select(*BOOKING_COLUMNS) if rows is None else rows.drop(START_WEEK)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Weekly no-show rates from the kept counts; weeks left with no booking drop."""
    weeks = _weeks(spark, path)
    if weeks is None:
        return weekly_no_show(spark.createDataFrame([], SCHEMAS["bookings"]))
    return rates_from_counts(weeks.where("all_bookings > 0").drop(_BATCH))
