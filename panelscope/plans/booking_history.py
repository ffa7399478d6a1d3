"""What was known of bookings at the end of every week, replayed from the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions import week_ending
from panelscope.plans.weekly_ops import NO_SHOW_COUNTS, WEEK, booking_flags, no_show_counts, rates_from_counts

AS_OF = "as_of_week"


def booking_status_as_of(bookings: DataFrame) -> DataFrame:
    """No-show rates per start week as they were known at the end of every week with updates.

    A version of a booking holds from the week of its update until the week of
    the booking's next one. It adds to its start week's counts in the first and
    takes itself off again in the second, so the counts of all weeks are running
    totals, and no booking is repeated for the weeks in which it is known.
    """
    versions = bookings.groupBy("booking_id", week_ending("updated_at").alias(AS_OF)).agg(F.max_by(
        F.struct("booking_start_date_utc", "doctor_type", "booking_sequence_type", "status"), "updated_at").alias("known"))
    later = F.lead(AS_OF).over(Window.partitionBy("booking_id").orderBy(AS_OF))
    flags = booking_flags(versions.select(AS_OF, later.alias("until"), "known.*")).withColumn(
        "settled", F.coalesce(F.col("status") != "scheduled", F.lit(False)))
    changes = flags.select("*", F.explode(F.array(
        F.struct(F.col(AS_OF).alias("changed"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("changed"), F.lit(-1).alias("sign")))).alias("change")).where("change.changed IS NOT NULL")
    counts = [*NO_SHOW_COUNTS, "settled_count"]
    changed = no_show_counts(changes.select("*", "change.*"), [WEEK, "changed", "sign"], settled_count=F.col("settled"))
    weekly = changed.groupBy(WEEK, "changed").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts))
    # One row per start week and later week with updates, so that totals also stand in weeks without a change.
    weeks = bookings.agg(F.collect_set(week_ending("updated_at"))).scalar()
    spine = weekly.select(WEEK).distinct().select(WEEK, F.explode(weeks).alias("changed"))
    so_far = Window.partitionBy(WEEK).orderBy("changed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        spine.join(weekly, [WEEK, "changed"], "left")
        .select(F.col("changed").alias(AS_OF), WEEK, *(F.sum(c).over(so_far).alias(c) for c in counts))
        .where((F.col("all_bookings") > 0) & (F.col(WEEK) <= F.col(AS_OF)))
    )
    return rates_from_counts(known, [AS_OF, WEEK], booking_count="all_bookings", settled_count="settled_count")
