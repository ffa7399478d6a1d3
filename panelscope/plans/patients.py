"""What patients do: how provider panels grow, and which schedule views lead to a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions import ratio, sum_when, week_ending
from panelscope.plans.weekly_ops import BREACH_HOURS, VIEW_TIME, WAIT_HOURS, WEEK, bookings_current

COMPLETED = "completed"
#: A view counts as booked if a booking starts within this many days.
BOOKED_WITHIN_DAYS = 28


def provider_panel_growth(bookings: DataFrame) -> DataFrame:
    """New and returning patients per provider and week with visits, and the panel's size so far.

    A visit is a completed booking. A patient is new in the week of their first
    visit to the provider, so the panel's size is the running total of new ones.
    """
    provider = ["doctor_id", "doctor_type"]
    seen = (
        bookings_current(bookings).where(F.col("status") == COMPLETED)
        .select(week_ending("booking_start_date_utc").alias(WEEK), *provider, "subscriber_id").distinct()
    )
    first = F.min(WEEK).over(Window.partitionBy(*provider, "subscriber_id"))
    weekly = seen.withColumn("_new", F.col(WEEK) == first).groupBy(WEEK, *provider).agg(
        F.count_if("_new").alias("new_patients"), F.count_if(~F.col("_new")).alias("returning_patients"))
    so_far = F.sum("new_patients").over(Window.partitionBy(*provider).orderBy(WEEK))
    return weekly.withColumn("panel_size", so_far)


def _with_booked(seen: DataFrame, bookings: DataFrame, pair: list[str]) -> DataFrame:
    """``seen`` views with ``booked``: whether a booking with equal ``pair`` starts soon after ``_at``; NULL equals nothing.

    Views and bookings of a pair are put in one order, latest first, where each
    view takes the booking start last passed: the next one after it. No view is
    paired with more than one booking.
    """
    starts = bookings_current(bookings).select(*pair, F.col("booking_start_date_utc").alias("_at")).distinct()
    events = seen.withColumn("_start", F.lit(None).cast("timestamp_ntz")).unionByName(
        starts.dropna().withColumn("_start", F.col("_at")), allowMissingColumns=True)
    latest_first = Window.partitionBy(*pair).orderBy(F.desc("_at"), F.desc_nulls_last("_start")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = events.withColumn("_next", F.last("_start", ignorenulls=True).over(latest_first)).where("view_id IS NOT NULL")
    soon = F.col("_next") <= F.col("_at") + F.make_dt_interval(F.lit(BOOKED_WITHIN_DAYS))
    return following.withColumn("booked", F.coalesce(soon, F.lit(False)))


def view_booking_conversion(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Share of views followed by a booking with the same provider, by week, booking type and wait."""
    seen = views.select("view_id", "subscriber_id", "doctor_id", F.col(VIEW_TIME).alias("_at"), "booking_type",
                        (F.col(WAIT_HOURS) > BREACH_HOURS).alias("over_72_hours")).distinct()
    following = _with_booked(seen, bookings, ["subscriber_id", "doctor_id"])
    counted = following.groupBy(week_ending("_at").alias(WEEK), "booking_type", "over_72_hours").agg(
        F.count("*").alias("view_count"), F.count_if("booked").alias("booked_view_count"))
    return counted.withColumn("booked_rate", ratio("booked_view_count", "view_count"))


#: A patient's next view belongs to the same session if it comes at most this long after the one before.
SESSION_GAP_MINUTES = 30


def schedule_view_sessions(views: DataFrame) -> DataFrame:
    """Patients' visits to the site: how many providers they compare and the shortest wait they see.

    Sessions are merged from partial ones before the shuffle, so neither row
    order nor midnight matters, and a session may be of any length.
    """
    provider = F.struct("doctor_id", "doctor_type")
    seen = views.select("view_id", "subscriber_id", VIEW_TIME, "doctor_id", "doctor_type", WAIT_HOURS).distinct()
    # A window ends before its gap is over, so a view after exactly the gap needs a little more.
    session = F.session_window(VIEW_TIME, f"{SESSION_GAP_MINUTES} minutes 1 microsecond")
    return seen.groupBy("subscriber_id", session).agg(
        F.min(VIEW_TIME).alias("session_start"), F.max(VIEW_TIME).alias("session_end"), F.count("*").alias("view_count"),
        F.size(F.collect_set(F.when(F.col("doctor_id").isNotNull(), provider))).cast("long").alias("provider_count"),
        F.min(WAIT_HOURS).alias("shortest_wait_hours"),
    ).drop("session_window")


def time_to_return_visit(bookings: DataFrame) -> DataFrame:
    """Share of patients who are back within any number of days of their first visit, per provider type.

    A survival curve: patients who are not back count as at risk for as long as
    they could be followed, up to the latest visit of the table. A visit is a
    completed booking. Curves are built from one row per type and day count.
    """
    visits = bookings_current(bookings).where(F.col("status") == COMPLETED).select(
        "subscriber_id", "doctor_type", F.col("booking_start_date_utc").cast("date").alias("day"))
    patient = ["subscriber_id", "doctor_type"]
    first = F.min("day").over(Window.partitionBy(*patient))
    patients = visits.distinct().withColumn("first", first).groupBy(*patient, "first").agg(
        F.min(F.when(F.col("day") > F.col("first"), F.col("day"))).alias("second"))
    last = visits.agg(F.max("day")).scalar()
    followed = patients.groupBy("doctor_type", F.datediff(F.coalesce("second", last), "first").alias("days")).agg(
        F.count("second").alias("returned"), F.count("*").alias("_ended"))
    still = Window.partitionBy("doctor_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("doctor_type").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        followed.withColumn("at_risk", F.sum("_ended").over(still)).where("returned > 0")
        .withColumn("returned_share", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
        .select("doctor_type", "days", "at_risk", "returned", "returned_share")
    )


def visit_weeks(bookings: DataFrame) -> DataFrame:
    """Patients per provider type, week with a visit and week of their visit before, NULL for a first one.

    This summary answers for any span of weeks how many different patients had a
    visit: those whose visit before lies ahead of the span. It has no more rows
    than pairs of weeks, however many patients there are.
    """
    weeks = bookings_current(bookings).where(F.col("status") == COMPLETED).select(
        "subscriber_id", "doctor_type", week_ending("booking_start_date_utc").alias(WEEK)).distinct()
    before = F.lag(WEEK).over(Window.partitionBy("subscriber_id", "doctor_type").orderBy(WEEK))
    return weeks.withColumn("previous_week", before).groupBy("doctor_type", WEEK, "previous_week").agg(
        F.count("*").alias("patient_count"))


def patient_reach(summary: DataFrame) -> DataFrame:
    """Different patients seen in every span of weeks per provider type, from :func:`visit_weeks`."""
    day, long_ago = F.unix_date("at"), F.lit("0001-01-01").cast("date")
    earlier = F.collect_set(WEEK).over(Window.partitionBy("doctor_type").orderBy(WEEK))
    spans = summary.select("doctor_type", WEEK).distinct().withColumn("firsts", earlier).select(
        "doctor_type", WEEK, F.explode("firsts").alias("at"), F.lit(0).alias("patient_count"), F.lit(True).alias("asked"))
    known = summary.select("doctor_type", WEEK, F.coalesce("previous_week", long_ago).alias("at"), "patient_count", F.lit(False).alias("asked"))
    # Patients of a week who had no visit from the span's first week on.
    new = F.sum("patient_count").over(Window.partitionBy("doctor_type", WEEK).orderBy(day).rangeBetween(Window.unboundedPreceding, -1))
    so_far = Window.partitionBy("doctor_type", "at").orderBy(WEEK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.unionByName(spans).withColumn("new", new).where("asked").select(
        "doctor_type", F.col("at").alias("first_week"), F.col(WEEK).alias("last_week"), F.sum("new").over(so_far).alias("patient_count"))


def state_demand_and_capacity(views: DataFrame, bookings: DataFrame, slots: DataFrame, roster: DataFrame) -> DataFrame:
    """Patients who looked for an appointment and got none, beside the hours left open, per week, state and provider type.

    A patient is served if any of their views in the group led to a booking with
    that type of provider. Capacity counts in every state in which its provider
    is listed, and in the NULL state if it isn't.
    """
    keys = [WEEK, "state", "doctor_type"]
    seen = views.select("view_id", "subscriber_id", "doctor_type", F.col("booking_state").alias("state"),
                        F.col(VIEW_TIME).alias("_at")).distinct()
    patients = _with_booked(seen, bookings, ["subscriber_id", "doctor_type"]).groupBy(
        week_ending("_at").alias(WEEK), "state", "doctor_type", "subscriber_id").agg(F.max("booked").alias("served"))
    demand = patients.groupBy(*keys).agg(F.count("*").alias("viewing_patients"), F.count_if(~F.col("served")).alias("unserved_patients"))
    provider = ["doctor_id", "doctor_type"]
    hours = slots.groupBy(WEEK, *provider).agg(sum_when(
        F.col("doctor_accepting_new_patients") == "available", F.col("available_appointments") / 4).alias("open_hours"))
    listed = roster.select(*provider, F.col("practice_state").alias("state")).distinct()
    capacity = hours.join(listed, provider, "left").select(*keys, "open_hours")
    both = demand.unionByName(capacity, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("viewing_patients", "unserved_patients")]
    return both.groupBy(*keys).agg(*counts, F.sum("open_hours").alias("open_hours"))
