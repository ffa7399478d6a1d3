"""Weekly operations scorecard: capacity, waits, breaches, no-shows, network, members.

Each source is reduced to one row per reporting week (a Sunday) by a single
``groupBy(week).agg(...)`` of conditional aggregates, so every metric of a
source shares one scan and one shuffle, and partial aggregation absorbs any
skew (a week key has few distinct values). The scorecard then left-joins the
small weekly summaries to the capacity weeks.

Event tables are keyed by the week holding the event's date; the cutoff is
tested on the week's last day, and a redundant bound on the raw event time
(``cutoff - 6 days``) lets the Parquet scan skip older row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.functions.columns import (
    avg_when,
    count_when,
    nonzero_max,
    ratio,
    sum_when,
    week_ending,
)
from panelscope.operators.relational import count_breaches, shift_period, since_date
from panelscope.operators.tables import align_on_spine, latest_per_key, newest_first
from panelscope.sources.sinks import checkpointed

WEEK = "reporting_week_ending"

# Slots are a quarter hour each.
SLOTS_PER_HOUR = 4
# A state breaches when its mean wait to the next free slot exceeds this.
BREACH_HOURS = 72
# First reporting week end the scorecard shows.
DEFAULT_SINCE = "2021-01-01"

# Doctor types reported separately.
DENTIST = "Dentist"
PEDIATRICIANS = "Pediatricians"
# The accepting-new-patients flag value that counts as open to new patients.
ACCEPTING = "available"
# Booking status and sequence values used by the no-show rates.
NO_SHOW = "no-showed"
INITIAL_SEQUENCE = "initial"

# Wait segments: output stem -> (plan, booking type). "rx" names initial dental.
WAIT_SEGMENTS: dict[str, tuple[str, str]] = {
    "credit_rx": ("Credit", "Initial dental"),
    "credit_surgery": ("Credit", "Initial surgery"),
    "employer_rx": ("Employer", "Initial dental"),
    "employer_surgery": ("Employer", "Initial surgery"),
}

# Member plan groups: output suffix -> plan values ("" is every plan).
MEMBER_PLAN_GROUPS: dict[str, tuple[str, ...] | None] = {
    "": None,
    "_dental": ("Dental", "Dental Maintenance"),
    "_surgery": ("Surgery",),
    "_dental_surgery": ("Dental + Surgery",),
}

VIEW_TIME = "schedule_viewed_event_date_utc"
WAIT_HOURS = "hours_from_schedule_viewed_to_next_available"
STATE = "booking_state"


def _wait_col(stem: str) -> str:
    return f"{stem}_initial_avg_hrs_to_nxt_available"


def _breach_col(stem: str) -> str:
    return f"{stem}_greater_than_{BREACH_HOURS}_hrs_to_next_available_count"


WAIT_COLUMNS = [_wait_col(s) for s in WAIT_SEGMENTS]
BREACH_COLUMNS = [_breach_col(s) for s in WAIT_SEGMENTS]


def _since_date(since: str | dt.date) -> Column:
    return F.lit(since).cast("date")


# ---------------------------------------------------------------------------
# Capacity
# ---------------------------------------------------------------------------


def weekly_capacity(slots: DataFrame, slots_per_hour: int = SLOTS_PER_HOUR) -> DataFrame:
    """Weekly booked, unused and offered hours and utilization, for dentists and pediatricians.

    Hours are slot sums over ``slots_per_hour`` in double precision; unused and
    new-patient hours only count rows whose flag is exactly "available".
    Utilization is booked over total slots as a fraction; NULL for a zero or
    NULL total.
    """
    per_hour = F.lit(float(slots_per_hour))
    metrics: list[Column] = []
    for type_name, suffix in ((DENTIST, "dentist"), (PEDIATRICIANS, "pediatricians")):
        is_type = F.col("doctor_type") == type_name
        accepting = is_type & (F.col("doctor_accepting_new_patients") == ACCEPTING)
        booked = sum_when(is_type, "booked_appointments")
        total = sum_when(is_type, "total_appointments")
        metrics += [
            (booked / per_hour).alias(f"hours_booked_{suffix}"),
            (sum_when(accepting, "available_appointments") / per_hour).alias(f"hours_unused_{suffix}"),
            (sum_when(accepting, "total_appointments") / per_hour).alias(f"new_pt_hours_offered_{suffix}"),
            (total / per_hour).alias(f"all_hours_offered_{suffix}"),
            ratio(booked, total).alias(f"utilization_{suffix}_pct"),
        ]
    return slots.groupBy(WEEK).agg(*metrics)


# ---------------------------------------------------------------------------
# Waits to the next free slot
# ---------------------------------------------------------------------------


def segment_condition(plan: str, booking_type: str) -> Column:
    """Views of one wait segment: plan and booking type equal as spelled."""
    return (F.col("subscriber_plan_type_1") == plan) & (F.col("booking_type") == booking_type)


def landed_views(views: DataFrame) -> DataFrame:
    """Schedule views once each, labelled with the week holding their event date.

    Re-delivered copies share a ``view_id`` and are identical rows, so removing
    repeated rows keeps one per view. Done as a distinct over whole rows, which
    is a hash aggregate with map-side combining; picking one row per id would
    need a sort-based aggregate over the wide text columns.
    """
    return views.distinct().withColumn(WEEK, week_ending(VIEW_TIME))


def wait_means() -> list[Column]:
    """The four segment means of hours to the next free slot, as aggregate columns."""
    return [
        avg_when(segment_condition(plan, booking_type), WAIT_HOURS).alias(_wait_col(stem))
        for stem, (plan, booking_type) in WAIT_SEGMENTS.items()
    ]


SEGMENT = "_segment"


def segment_code() -> Column:
    """Index of the wait segment a view falls in (segments do not overlap); NULL for none."""
    code = None
    for i, (plan, booking_type) in enumerate(WAIT_SEGMENTS.values()):
        cond = segment_condition(plan, booking_type)
        code = F.when(cond, F.lit(i)) if code is None else code.when(cond, F.lit(i))
    return code


def _sum_col(stem: str) -> str:
    return f"{stem}_hours"


def _n_col(stem: str) -> str:
    return f"{stem}_views"


def segment_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: each segment's sum of hours and number of views with hours.

    ``rows`` carry ``_segment`` and the hours, one row per distinct view.
    """
    parts: list[Column] = []
    for i, stem in enumerate(WAIT_SEGMENTS):
        in_seg = F.col(SEGMENT) == i
        parts += [
            sum_when(in_seg, WAIT_HOURS).alias(_sum_col(stem)),
            count_when(in_seg, WAIT_HOURS).alias(_n_col(stem)),
        ]
    return rows.groupBy(*keys).agg(*parts)


def view_segment_sums(views: DataFrame) -> DataFrame:
    """Per (week, state) segment sums over distinct views, in one pass over the views.

    A view's copies are identical, so de-duplicating on (week, state, view id)
    is exact. Only views in a segment with hours keep their id; every other
    row is reduced to a placeholder per (week, state), which map-side
    partial aggregation collapses before the shuffle, so only the views that
    can change a mean are de-duplicated. Weeks and states with no such view
    still get a row, with NULL means.
    """
    code = segment_code()
    counts = code.isNotNull() & F.col(WAIT_HOURS).isNotNull()
    keyed = views.select(
        week_ending(VIEW_TIME).alias(WEEK),
        STATE,
        F.when(counts, F.col("view_id")).alias("_view"),
        F.when(counts, code).alias(SEGMENT),
        F.when(counts, F.col(WAIT_HOURS)).alias(WAIT_HOURS),
    )
    per_view = keyed.groupBy(WEEK, STATE, "_view").agg(
        F.max(SEGMENT).alias(SEGMENT), F.max(WAIT_HOURS).alias(WAIT_HOURS)
    )
    return segment_sums(per_view, [WEEK, STATE])


def state_means(sums: DataFrame) -> DataFrame:
    """Per-state weekly means from segment sums and counts (NULL with no views)."""
    return sums.select(
        WEEK,
        STATE,
        *[ratio(_sum_col(s), _n_col(s)).alias(_wait_col(s)) for s in WAIT_SEGMENTS],
    )


def weekly_means(sums: DataFrame) -> DataFrame:
    """Weekly means over all states, adding the states' sums and counts."""
    return sums.groupBy(WEEK).agg(
        *[ratio(F.sum(_sum_col(s)), F.sum(_n_col(s))).alias(_wait_col(s)) for s in WAIT_SEGMENTS]
    )


def weekly_wait(views: DataFrame) -> DataFrame:
    """Weekly mean hours to the next free slot for the four plan and booking-type segments.

    Each view counts once. A week with views but none in a segment has NULL
    there; plan and booking type must match exactly as spelled.
    """
    return weekly_means(view_segment_sums(views))


def weekly_wait_by_provider(views: DataFrame) -> DataFrame:
    """Weekly mean hours to the next free slot per provider, over all views and per segment.

    Copies of a view are dropped by its id, so a provider with many views is
    spread over all tasks, and its means are combined before they are shuffled.
    """
    keys = ["doctor_id", "doctor_type"]
    once = views.select("view_id", VIEW_TIME, *keys, "subscriber_plan_type_1", "booking_type", WAIT_HOURS).dropDuplicates(["view_id"])
    return once.withColumn(WEEK, week_ending(VIEW_TIME)).groupBy(WEEK, *keys).agg(
        F.avg(WAIT_HOURS).alias("avg_hrs_to_nxt_available"), *wait_means())


def weekly_state_wait(views: DataFrame) -> DataFrame:
    """The four weekly mean waits per booking state (NULL state is a group)."""
    return state_means(view_segment_sums(views))


def wait_breaches(state_wait: DataFrame, hours: float = BREACH_HOURS) -> DataFrame:
    """Per week, the number of non-NULL states whose segment mean is above ``hours``.

    Strictly above: a mean of exactly ``hours`` or a NULL mean does not count.
    """
    metrics = {_breach_col(stem): _wait_col(stem) for stem in WAIT_SEGMENTS}
    return count_breaches(state_wait, [WEEK], STATE, metrics, hours)


def weekly_wait_breaches(views: DataFrame) -> DataFrame:
    """Per week and segment, how many booking states wait more than 72 hours on average."""
    return wait_breaches(weekly_state_wait(views))


def recent_views(views: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Views whose date can fall in a week ending on or after ``since``.

    A week ending on or after ``since`` starts at most six days before it, so
    the bound ``time >= since - 6 days`` is exact; it is written on the raw
    event time so that it reaches the Parquet scan.
    """
    lower = F.date_sub(_since_date(since), 6).cast("timestamp_ntz")
    return views.where(F.col(VIEW_TIME) >= lower)


def wait_and_breaches(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weekly means and breach counts from the same per-state sums (one scan, one de-duplication).

    The sums (one row per week and state) are checkpointed: the two branches
    prune them differently, so otherwise each would rescan and de-duplicate
    the views.
    """
    sums = checkpointed(view_segment_sums(views))
    return weekly_means(sums), wait_breaches(state_means(sums))


# ---------------------------------------------------------------------------
# Bookings and no-shows
# ---------------------------------------------------------------------------

BOOKING_COLUMNS = [
    "booking_id",
    "booking_start_date_utc",
    "status",
    "doctor_id",
    "doctor_type",
    "booking_sequence_type",
    "subscriber_id",
    "updated_at",
]


def bookings_current(bookings: DataFrame) -> DataFrame:
    """Current state of every booking: its row with the greatest ``updated_at``.

    Rows equal in booking id and ``updated_at`` are copies; arrival order does
    not matter.
    """
    return latest_per_key(bookings.select(*BOOKING_COLUMNS), "booking_id", "updated_at")


# Bits of the packed current-state code used by the no-show rates.
_PED, _DENT, _NOSHOW, _INITIAL = 1, 2, 4, 8
_FLAG_BITS = 16


def _booking_code() -> Column:
    """Pack the week's day number and four flags into one long.

    The no-show rates need only the week and four yes/no facts of each
    booking's current row; packing them lets the latest-row pick run as a
    fixed-width hash aggregate with map-side combining.
    """
    def bit(cond: Column, value: int) -> Column:
        return F.when(cond, F.lit(value)).otherwise(F.lit(0))

    week_day = F.unix_date(week_ending("booking_start_date_utc")).cast("long")
    return (
        week_day * F.lit(_FLAG_BITS)
        + bit(F.col("doctor_type") == PEDIATRICIANS, _PED)
        + bit(F.col("doctor_type") == DENTIST, _DENT)
        + bit(F.col("status") == NO_SHOW, _NOSHOW)
        + bit(F.col("booking_sequence_type") == INITIAL_SEQUENCE, _INITIAL)
    )


def booking_flags(current: DataFrame) -> DataFrame:
    """Week and flags of booking rows that are already current (one per booking)."""
    return current.select(
        "*",
        week_ending("booking_start_date_utc").alias(WEEK),
        F.coalesce(F.col("doctor_type") == PEDIATRICIANS, F.lit(False)).alias("is_ped"),
        F.coalesce(F.col("doctor_type") == DENTIST, F.lit(False)).alias("is_dent"),
        F.coalesce(F.col("status") == NO_SHOW, F.lit(False)).alias("no_show"),
        F.coalesce(F.col("booking_sequence_type") == INITIAL_SEQUENCE, F.lit(False)).alias("initial"),
    )


def current_booking_flags(bookings: DataFrame) -> DataFrame:
    """Week and flags of each booking's current row: (week, is_ped, is_dent, no_show, initial)."""
    code = bookings.groupBy("booking_id").agg(F.max_by(_booking_code(), F.col("updated_at")).alias("_c"))
    c = F.col("_c")
    flags = F.pmod(c, F.lit(_FLAG_BITS))

    def has(bit: int) -> Column:
        return F.pmod(F.floor(flags / F.lit(bit)), F.lit(2)) == 1

    return code.select(
        F.date_from_unix_date(((c - flags) / F.lit(_FLAG_BITS)).cast("int")).alias(WEEK),
        has(_PED).alias("is_ped"),
        has(_DENT).alias("is_dent"),
        has(_NOSHOW).alias("no_show"),
        has(_INITIAL).alias("initial"),
    )


NO_SHOW_COUNTS = [
    "all_bookings",
    "ped_bookings",
    "ped_no_shows",
    "ped_initial_bookings",
    "ped_initial_no_shows",
    "dent_bookings",
    "dent_no_shows",
    "dent_initial_no_shows",
]


def no_show_counts(flags: DataFrame, keys: list[str], **more: Column) -> DataFrame:
    """Counts behind the no-show rates per ``keys``, from one row of flags per booking.

    ``more`` counts the bookings that meet other conditions.

    Counts add up across any split of the bookings, so partial counts (per
    bucket of booking ids, say) can be summed into the weekly rates.
    """
    ped, dent = F.col("is_ped"), F.col("is_dent")
    ns, ini = F.col("no_show"), F.col("initial")
    conditions = [F.lit(True), ped, ped & ns, ped & ini, ped & ns & ini, dent, dent & ns, dent & ns & ini]
    return flags.groupBy(*keys).agg(
        *[count_when(c).alias(name) for c, name in zip(conditions, NO_SHOW_COUNTS)],
        *[count_when(c).alias(name) for name, c in more.items()],
    )


def rates_from_counts(counts: DataFrame, keys: Sequence[str] = (WEEK,), **sums: str) -> DataFrame:
    """No-show rates from (partial) counts, per week unless other ``keys`` are given.

    ``sums`` names counts to add up and return before the rates.

    Each rate is numerator over divisor: NULL with no divisor, 0 with no
    numerator. The dentists' initial rate divides by all dentist bookings,
    unlike the pediatricians'.
    """
    c = {name: F.sum(name) for name in NO_SHOW_COUNTS}
    return counts.groupBy(*keys).agg(
        *[F.sum(count).alias(name) for name, count in sums.items()],
        ratio(c["ped_no_shows"], c["ped_bookings"]).alias("pediatricians_no_show_rate"),
        ratio(c["ped_initial_no_shows"], c["ped_initial_bookings"]).alias("pediatricians_initial_no_show_rate"),
        ratio(c["dent_no_shows"], c["dent_bookings"]).alias("dentist_no_show_rate"),
        ratio(c["dent_initial_no_shows"], c["dent_bookings"]).alias("dentist_initial_no_show_rate"),
    )


def no_show_rates(flags: DataFrame) -> DataFrame:
    """Weekly no-show rates from one row of flags per current booking."""
    return rates_from_counts(no_show_counts(flags, [WEEK]))


def weekly_no_show(bookings: DataFrame) -> DataFrame:
    """Weekly no-show rates of current bookings, overall and initial, per type."""
    return no_show_rates(current_booking_flags(bookings))


# ---------------------------------------------------------------------------
# Network and members
# ---------------------------------------------------------------------------


def weekly_network(network: DataFrame) -> DataFrame:
    """Weekly active doctors by type and specialty, hours offered per doctor, network size.

    The week is ``reporting_date_week`` as stored. Hours per doctor are the
    week's largest non-zero hours over all rows divided by the type's active
    doctors (dental hours go with pediatricians, surgery hours with dentists).
    """
    is_ped = F.col("doctor_type") == PEDIATRICIANS
    is_dent = F.col("doctor_type") == DENTIST
    ped = sum_when(is_ped, "active_doctors")
    dent = sum_when(is_dent, "active_doctors")
    return (
        network.withColumnRenamed("reporting_date_week", WEEK)
        .groupBy(WEEK)
        .agg(
            ped.alias("total_pediatricians"),
            sum_when(F.col("specialty_final") == "Specialist", "active_doctors").alias("total_specialists"),
            sum_when(F.col("specialty_final") == "NP", "active_doctors").alias("total_np"),
            sum_when(F.col("specialty_final") == "PCP", "active_doctors").alias("other_non_psych"),
            ratio(nonzero_max("dental_total_hours_offered"), ped).alias("avg_time_offered_per_pediatricians"),
            dent.alias("total_dentist"),
            ratio(nonzero_max("surgery_total_hours_offered"), dent).alias("avg_time_offered_per_dentist"),
            (ped + dent).alias("network_count"),
        )
    )


def weekly_members(subscribers: DataFrame) -> DataFrame:
    """Weekly active subscribers net of employer-disengaged ones, overall and per plan group.

    Week starts are moved to week ends by adding six days. Each difference is
    taken after summing, so a NULL on one side does not erase the other rows.
    """
    metrics = []
    for suffix, plans in MEMBER_PLAN_GROUPS.items():
        cond = F.lit(True) if plans is None else F.col("subscriber_last_plan_type").isin(*plans)
        active = sum_when(cond, "active_subscribers")
        disengaged = sum_when(cond, "active_and_employer_disengaged_subscribers")
        metrics.append((active - disengaged).alias(f"active_subscribers_net_disengaged{suffix}"))
    return shift_period(subscribers, "reporting_date_week", WEEK).groupBy(WEEK).agg(*metrics)


# ---------------------------------------------------------------------------
# Scorecard
# ---------------------------------------------------------------------------

NETWORK_REPORT_COLUMNS = [
    "total_pediatricians",
    "total_np",
    "other_non_psych",
    "avg_time_offered_per_pediatricians",
    "total_dentist",
    "avg_time_offered_per_dentist",
    "network_count",
]


def scorecard_from(
    capacity: DataFrame,
    wait: DataFrame,
    breaches: DataFrame,
    no_show: DataFrame,
    network: DataFrame,
    members: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
) -> DataFrame:
    """Align the weekly summaries on the capacity weeks from ``since`` on, newest first."""
    spine = since_date(capacity, WEEK, since)
    out = align_on_spine(
        spine,
        [wait, breaches, no_show, network.select(WEEK, *NETWORK_REPORT_COLUMNS), members],
        WEEK,
    )
    return newest_first(out, WEEK)


def report_weekly_ops(
    slots: DataFrame,
    views: DataFrame,
    bookings: DataFrame,
    network: DataFrame,
    subscribers: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
) -> DataFrame:
    """The weekly operations scorecard: one row per capacity week from ``since`` on.

    Weeks are tested on their last day, so events from the days before the
    cutoff still count in the first week. Scans of the event and summary tables
    are bounded to ``since - 6 days`` on their raw dates, which is exact and
    lets Parquet skip older data. Bookings are not bounded before their current
    state is picked, since an older version may have another start date.
    """
    start = _since_date(since)
    lower = F.date_sub(start, 6)
    wait, breaches = wait_and_breaches(recent_views(views, since))
    return scorecard_from(
        weekly_capacity(slots.where(F.col(WEEK) >= start)),
        wait,
        breaches,
        weekly_no_show(bookings),
        weekly_network(network.where(F.col("reporting_date_week") >= start)),
        weekly_members(subscribers.where(F.col("reporting_date_week") >= lower)),
        since,
    )
