"""Each table operator applied on its own to the provider-network tables.

These jobs run one operator of :mod:`panelscope.operators.relational` (or
:mod:`panelscope.operators.tables`) over a whole table, with the columns the
reports use it on. They make every step inspectable and testable alone, and
several of them rebuild a report ingredient by the plain operator path,
independent of the fused single pass the reports take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.operators import relational as R
from panelscope.operators import tables as T
from panelscope.plans import market_share as ms
from panelscope.plans import weekly_ops as wo
from panelscope.sources.tables import read_table

_OWN = [ms.BOOKED_P, ms.INITIAL_P, ms.OFFERED_P]


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.provider_activity(read_table(spark, base_dir, "provider_weekly"))


def _window(spark: SparkSession, base_dir: str, days: int) -> DataFrame:
    return R.trailing_window(_activity(spark, base_dir), ms.AGE, days)


def _city_totals(rows: DataFrame, prefix: str) -> DataFrame:
    totals = R.sum_repeated_totals(
        rows.withColumnRenamed(ms.OFFERED_P, "offered"),
        [ms.WEEK, ms.DTYPE, ms.CITY],
        [ms.DTYPE, ms.CITY],
        [ms.BOOKED, ms.INITIAL],
        ["offered"],
    )
    return R.project_columns(totals, {
        ms.DTYPE: ms.DTYPE,
        ms.CITY: ms.CITY,
        f"{prefix}_{ms.BOOKED}": ms.BOOKED,
        f"{prefix}_{ms.INITIAL}": ms.INITIAL,
        f"{prefix}_{ms.OFFERED}": "offered",
    })


def _own_city(spark: SparkSession, base_dir: str, days: int, prefix: str) -> DataFrame:
    return R.sum_by(_window(spark, base_dir, days), ms.PROVIDER_CITY_KEYS, _OWN, prefix=f"{prefix}_")


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "schedule_views")


def _segments() -> dict[str, object]:
    return {
        f"{stem}_initial": wo.segment_condition(plan, booking_type)
        for stem, (plan, booking_type) in wo.WAIT_SEGMENTS.items()
    }


def _type_segments() -> dict[str, object]:
    return {"dentist": F.col("doctor_type") == wo.DENTIST, "pediatricians": F.col("doctor_type") == wo.PEDIATRICIANS}


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider weekly columns the share reports read, with their declared types."""
    cols = [ms.WEEK, ms.TABLE_MAX, ms.USER, ms.DOC_ID, ms.DTYPE, ms.NAME, ms.CITY]
    return read_table(spark, base_dir, "provider_weekly", cols)


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows narrowed to the report's identity columns, renamed for display."""
    return R.project_columns(
        _activity(spark, base_dir),
        {"user_key": ms.USER, "provider_type": ms.DTYPE, "provider_name": ms.NAME, "city": ms.CITY},
    )


def switch_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider weekly rows with the six measures taken from the family their type selects."""
    weekly = read_table(spark, base_dir, "provider_weekly")
    pairs = ms.measure_pairs()
    switched = R.switch_measures(weekly, F.col(ms.DTYPE) == ms.MEDICATION_TYPE, pairs)
    return switched.select(ms.WEEK, ms.DOC_ID, ms.DTYPE, ms.CITY, *pairs)


def age_from_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider weekly row's week and its age in days from the table's anchor."""
    weekly = read_table(spark, base_dir, "provider_weekly")
    aged = R.age_from_anchor(weekly, ms.WEEK, ms.anchor_week(weekly), ms.AGE)
    return aged.select(ms.WEEK, ms.DOC_ID, ms.DTYPE, ms.CITY, ms.AGE)


def trailing_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows of the short window (age of 6 days or less, later weeks included)."""
    return _window(spark, base_dir, ms.SHORT_WINDOW_DAYS)


def since_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot capacity rows of weeks ending on or after the scorecard's default cutoff."""
    return R.since_date(read_table(spark, base_dir, "slot_capacity"), wo.WEEK, wo.DEFAULT_SINCE)


def flag_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every schedule view with one flag per wait segment (NULL where a field is NULL)."""
    flagged = R.flag_segments(_views(spark, base_dir), _segments())
    return flagged.select("view_id", *_segments())


def join_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short and long window city totals side by side, for markets in both (plain path)."""
    return R.join_matched(
        _city_totals(_window(spark, base_dir, ms.SHORT_WINDOW_DAYS), "r7"),
        _city_totals(_window(spark, base_dir, ms.LONG_WINDOW_DAYS), "r28"),
        [ms.DTYPE, ms.CITY],
    )


def join_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window provider-city volumes with the short window's matching volumes, if any."""
    long = _own_city(spark, base_dir, ms.LONG_WINDOW_DAYS, "r28")
    short = _own_city(spark, base_dir, ms.SHORT_WINDOW_DAYS, "r7").drop(ms.USER, ms.NAME)
    return R.join_optional(long, short, [ms.DOC_ID, ms.DTYPE, ms.CITY])


def attach_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window provider-city volumes with their market's paired totals attached."""
    return R.attach_totals(
        _own_city(spark, base_dir, ms.LONG_WINDOW_DAYS, "r28"), join_matched(spark, base_dir), [ms.DTYPE, ms.CITY]
    )


def active_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with long window activity, carrying any short window activity."""
    roster = read_table(spark, base_dir, "provider_roster").select(ms.DOC_ID, ms.DTYPE, "first_name", "last_name")
    keys = [ms.USER, ms.DOC_ID, ms.NAME, ms.DTYPE]
    long = R.sum_by(_window(spark, base_dir, ms.LONG_WINDOW_DAYS), keys, _OWN, "r28_").drop(ms.USER, ms.NAME)
    short = R.sum_by(_window(spark, base_dir, ms.SHORT_WINDOW_DAYS), keys, _OWN, "r7_").drop(ms.USER, ms.NAME)
    return R.active_roster(roster, short, long, [ms.DOC_ID, ms.DTYPE])


def align_on_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capacity week with that week's no-show rates and members, NULL where absent."""
    return T.align_on_spine(
        wo.weekly_capacity(read_table(spark, base_dir, "slot_capacity")).select(wo.WEEK, "utilization_dentist_pct"),
        [
            wo.weekly_no_show(read_table(spark, base_dir, "bookings")),
            wo.weekly_members(read_table(spark, base_dir, "subscribers_weekly")),
        ],
        wo.WEEK,
    )


def sum_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own short window volumes per provider and city, by the plain grouped sum."""
    return _own_city(spark, base_dir, ms.SHORT_WINDOW_DAYS, "r7")


def latest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest load week of the provider weekly table (one row)."""
    return R.latest_period(read_table(spark, base_dir, "provider_weekly"), ms.TABLE_MAX)


def sum_repeated_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window city market totals, collapsing repeated totals per week (plain path)."""
    return _city_totals(_window(spark, base_dir, ms.LONG_WINDOW_DAYS), "r28")


def count_distinct_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct long window cities per provider, as spelled."""
    return R.count_distinct_by(
        _window(spark, base_dir, ms.LONG_WINDOW_DAYS), ms.PROVIDER_KEYS, ms.CITY, "r28_reporting_citys_count_p"
    )


def segment_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked slots per week for dentists and for pediatricians (NULL for an empty segment)."""
    return R.segment_sum(read_table(spark, base_dir, "slot_capacity"), [wo.WEEK], _type_segments(), "booked_appointments")


def segment_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean hours to the next free slot per segment, over views counted once."""
    needed = ["view_id", wo.VIEW_TIME, "subscriber_plan_type_1", "booking_type", wo.WAIT_HOURS]
    return R.segment_avg(wo.landed_views(_views(spark, base_dir).select(*needed)), [wo.WEEK], _segments(), wo.WAIT_HOURS)


def count_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week, the booking states whose mean wait in a segment exceeds 72 hours."""
    metrics = dict(zip(wo.BREACH_COLUMNS, wo.WAIT_COLUMNS))
    return R.count_breaches(wo.weekly_state_wait(_views(spark, base_dir)), [wo.WEEK], wo.STATE, metrics, wo.BREACH_HOURS)


def nonzero_max_per_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week, the largest non-zero dental hours over the active pediatricians."""
    return R.nonzero_max_per_head(
        read_table(spark, base_dir, "network_weekly"),
        ["reporting_date_week"],
        "dental_total_hours_offered",
        "active_doctors",
        F.col("doctor_type") == wo.PEDIATRICIANS,
        "avg_time_offered_per_pediatricians",
    )


def ratio_of_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly utilization (booked over total slots) for dentists and for pediatricians."""
    return R.ratio_of_sums(
        read_table(spark, base_dir, "slot_capacity"), [wo.WEEK], _type_segments(),
        "booked_appointments", "total_appointments",
    )


def event_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly no-show rates of current bookings, each rate with its own population."""
    current = wo.bookings_current(read_table(spark, base_dir, "bookings"))
    rows = wo.booking_flags(current)
    ped, dent, ns, ini = F.col("is_ped"), F.col("is_dent"), F.col("no_show"), F.col("initial")
    return R.event_rate(rows, [wo.WEEK], {
        "pediatricians_no_show_rate": (ped & ns, ped),
        "pediatricians_initial_no_show_rate": (ped & ns & ini, ped & ini),
        "dentist_no_show_rate": (dent & ns, dent),
        "dentist_initial_no_show_rate": (dent & ns & ini, dent),
    })


def net_of_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active subscribers net of employer-disengaged ones per week start and plan group."""
    group = lambda plans: F.lit(True) if plans is None else F.col("subscriber_last_plan_type").isin(*plans)
    nets = {
        f"active_subscribers_net_disengaged{suffix}": [
            (1, group(plans), "active_subscribers"),
            (-1, group(plans), "active_and_employer_disengaged_subscribers"),
        ]
        for suffix, plans in wo.MEMBER_PLAN_GROUPS.items()
    }
    return R.net_of_sums(read_table(spark, base_dir, "subscribers_weekly"), ["reporting_date_week"], nets)


def running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window provider-city rows with each user key's running count of cities."""
    return T.running_count(_own_city(spark, base_dir, ms.LONG_WINDOW_DAYS, "r28"), [ms.USER], ms.CITY, "city_service_counts")


def number_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window provider-city rows numbered within each doctor id in city order."""
    return T.number_rows(
        _own_city(spark, base_dir, ms.LONG_WINDOW_DAYS, "r28"),
        [ms.DOC_ID], [ms.CITY, ms.DTYPE, ms.NAME, ms.USER], "doctor_row_number",
    )


def newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly capacity over all weeks, newest first."""
    return T.newest_first(wo.weekly_capacity(read_table(spark, base_dir, "slot_capacity")), wo.WEEK)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking rows with their start and update times cast to dates."""
    rows = read_table(spark, base_dir, "bookings", ["booking_id", "booking_start_date_utc", "updated_at"])
    return R.normalize_dates(rows, ["booking_start_date_utc", "updated_at"])


def bucket_week_ending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every schedule view row with the Sunday ending its week."""
    views = read_table(spark, base_dir, "schedule_views", ["view_id", wo.VIEW_TIME])
    return R.bucket_week_ending(views, wo.VIEW_TIME, wo.WEEK)


def shift_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber rows with their week start moved to the week's end."""
    rows = read_table(spark, base_dir, "subscribers_weekly", ["reporting_date_week", "subscriber_last_plan_type"])
    return R.shift_period(rows, "reporting_date_week", wo.WEEK)


def zero_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long window provider-city volumes with missing sums read as 0."""
    return R.zero_fill(_own_city(spark, base_dir, ms.LONG_WINDOW_DAYS, "r28"), [f"r28_{m}" for m in _OWN])


def share_or_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider-city's long window booked share of its market; 0 where undefined."""
    rows = attach_totals(spark, base_dir)
    out = R.with_share_or_zero(rows, "r28_net_booked_appointments_share", f"r28_{ms.BOOKED_P}", f"r28_{ms.BOOKED}")
    return out.select(*ms.PROVIDER_CITY_KEYS, "r28_net_booked_appointments_share")


def share_or_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider-city's long window share of offered slots; NULL where the market has none."""
    rows = attach_totals(spark, base_dir)
    out = R.with_share_or_null(
        rows, "r28_net_offers_from_total_offers_share", f"r28_{ms.OFFERED_P}", f"r28_{ms.OFFERED}"
    )
    return out.select(*ms.PROVIDER_CITY_KEYS, "r28_net_offers_from_total_offers_share")


def slots_to_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot capacity rows with their slot counts in hours."""
    cols = ["booked_appointments", "available_appointments", "total_appointments"]
    rows = read_table(spark, base_dir, "slot_capacity", [wo.WEEK, "doctor_id", "doctor_type", *cols])
    return R.slots_to_hours(rows, cols)


def display_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with their display name."""
    roster = read_table(spark, base_dir, "provider_roster", [ms.DOC_ID, ms.DTYPE, "first_name", "last_name"])
    return R.display_name(roster, "first_name", "last_name", ms.NAME).select(ms.DOC_ID, ms.DTYPE, ms.NAME)


def typed_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with their typed user key."""
    roster = read_table(spark, base_dir, "provider_roster", [ms.DOC_ID, ms.DTYPE])
    return R.typed_key(roster, ms.DTYPE, ms.DOC_ID, ms.USER)

