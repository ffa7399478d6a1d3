"""Provider market share over trailing windows: the city and provider reports.

Input is ``provider_weekly``: one row per week, provider and city, carrying the
provider's own weekly counts (``_p`` columns) and its market's totals repeated
on every row of the market. Each row's *age* is the number of days from its
week to the table's anchor, the latest ``reporting_week_ending_table_max``.
The short window (r7) keeps ages up to 6 days, the long window (r28) up to 28
days, which covers five weekly snapshots. Later weeks have negative ages and
fall in both windows.

Plan shape. The anchor is a scalar subquery, evaluated once. Every report then
makes a single pass over the long window: the short window is a subset of the
long one, so each aggregate carries the r28 figures and, through conditional
aggregates, the r7 figures of the same groups, plus a count of short-window
rows that tells whether a group exists in r7. The market's repeated totals
are collapsed per week with ``max`` before being summed over weeks.

Every function takes ``scope``: extra key columns (such as an anchor week) that
are added to every grouping, join and window. With an empty scope the result
is one report; the snapshot history passes ``anchor_week`` to compute every
weekly snapshot in the same job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.functions.columns import (
    count_when,
    display_name,
    max_when,
    pick_family,
    share_or_null,
    share_or_zero,
    sum_when,
    typed_key,
)
from panelscope.operators.relational import (
    age_from_anchor,
    attach_totals,
    join_matched,
    join_optional,
    latest_period,
    project_columns,
    switch_measures,
    trailing_window,
)
from panelscope.operators.tables import number_rows, running_count
from panelscope.sources.sinks import checkpointed

WEEK = "reporting_week_ending"
TABLE_MAX = "reporting_week_ending_table_max"
AGE = "days_from_reporting_week_to_max_week"
USER = "doctor_user_id"
DOC_ID = "doctor_id"
DTYPE = "doctor_type"
NAME = "full_name"
CITY = "reporting_city"

# Trailing windows, as maximum age in days from the anchor week.
SHORT_WINDOW_DAYS = 6
LONG_WINDOW_DAYS = 28

# Doctor type whose measures come from the medication columns; all other
# types (misspellings and NULL included) use the therapy columns.
MEDICATION_TYPE = "Pediatricians"

BOOKED_P = "net_booked_appointments_p"
BOOKED = "net_booked_appointments"
INITIAL_P = "net_initial_booked_appointments_p"
INITIAL = "net_initial_booked_appointments"
OFFERED_P = "net_total_appointments_offered_p"
OFFERED = "net_total_appointments_offered"

# Output measure name -> source column stem; the family and suffix are added.
_MEASURE_SOURCES = {
    BOOKED_P: ("net_booked_appointments", "_p"),
    BOOKED: ("net_booked_appointments", ""),
    INITIAL_P: ("net_initial_booked_appointments", "_p"),
    INITIAL: ("net_initial_booked_appointments", ""),
    OFFERED_P: ("net_total_appointments", "_p"),
    OFFERED: ("net_total_appointments", ""),
}

PROVIDER_CITY_KEYS = [USER, DOC_ID, NAME, DTYPE, CITY]
PROVIDER_KEYS = [USER, DOC_ID, NAME, DTYPE]
OWN_MEASURES = [BOOKED_P, INITIAL_P, OFFERED_P]

_SHORT_ROWS = "_short_rows"


def _short() -> Column:
    return F.col(AGE) <= SHORT_WINDOW_DAYS


# ---------------------------------------------------------------------------
# Activity rows
# ---------------------------------------------------------------------------


def anchor_week(weekly: DataFrame) -> Column:
    """The anchor as a scalar subquery: max of the table-max column, NULLs ignored."""
    return weekly.agg(F.max(TABLE_MAX)).scalar()


def data_anchor_week(weekly: DataFrame) -> DataFrame:
    """One row holding the anchor week both share reports measure windows from.

    It is the maximum of ``reporting_week_ending_table_max`` over every row, not
    of the week column, and NULL for an empty or all-NULL column.
    """
    return latest_period(weekly, TABLE_MAX)


def measure_pairs() -> dict[str, tuple[str, str]]:
    """Output measure -> (medication column, therapy column)."""
    return {
        name: (f"{stem}_medication{suffix}", f"{stem}_therapy{suffix}")
        for name, (stem, suffix) in _MEASURE_SOURCES.items()
    }


def _is_medication() -> Column:
    return F.col(DTYPE) == MEDICATION_TYPE


def chosen_measures(weekly: DataFrame) -> list[Column]:
    """The six measures, from the medication family for pediatricians and therapy otherwise."""
    return [pick_family(_is_medication(), a, b).alias(name) for name, (a, b) in measure_pairs().items()]


def provider_activity(weekly: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Every ``provider_weekly`` row with its age from the anchor and its six chosen measures.

    ``anchor`` defaults to :func:`anchor_week`; the clock is never read. Repeats
    are kept; a NULL week or anchor gives a NULL age.
    """
    anchor = anchor_week(weekly) if anchor is None else anchor
    chosen = switch_measures(weekly, _is_medication(), measure_pairs())
    aged = age_from_anchor(chosen, WEEK, anchor, AGE)
    return project_columns(
        aged, [WEEK, TABLE_MAX, AGE, USER, DOC_ID, DTYPE, NAME, CITY, *_MEASURE_SOURCES]
    )


def recent_activity(weekly: DataFrame, anchor: dt.date | None) -> DataFrame:
    """Activity rows aged from a known ``anchor``, or from the table's own if None.

    A known anchor bounds the week by a literal, which reaches the Parquet scan
    of any table layout.
    """
    if anchor is None:
        return provider_activity(weekly)
    first = anchor - dt.timedelta(days=LONG_WINDOW_DAYS)
    return provider_activity(weekly.where(F.col(WEEK) >= F.lit(first)), F.lit(anchor))


def long_window(activity: DataFrame) -> DataFrame:
    """Rows in the long trailing window (age <= 28); NULL ages drop."""
    return trailing_window(activity, AGE, LONG_WINDOW_DAYS)


def window_slice(activity: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Long-window rows pre-aggregated per week and provider-city group.

    Own counts are summed and the repeated market totals collapsed with
    ``max``; both are exact to aggregate again (sums of sums, max of max), so
    every model of the reports can be computed from this slice instead of the
    raw rows.
    """
    return long_window(activity).groupBy(*scope, WEEK, AGE, *PROVIDER_CITY_KEYS).agg(
        *[F.sum(m).alias(m) for m in OWN_MEASURES],
        F.max(BOOKED).alias(BOOKED),
        F.max(INITIAL).alias(INITIAL),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back, cutting lineage.

    The reports use their window slice, and their own-volume aggregate, in
    several branches (the long window rows, the short-window match, market
    totals, running counts). Catalyst prunes each branch's aggregate
    differently, so without this every branch would recompute it from the
    source. A reliable checkpoint computes each once and also keeps a lost
    executor from forcing a rescan of the source.
    """
    return checkpointed(df)


def market_by_week(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse the market totals repeated on provider rows, per ``keys`` + type + city.

    Booked and initial market totals are repeated on each provider row, so they
    are collapsed with ``max``; offered comes from the providers' own counts
    and is summed.
    """
    return rows.groupBy(*keys, DTYPE, CITY).agg(
        F.max(BOOKED).alias(BOOKED),
        F.max(INITIAL).alias(INITIAL),
        F.sum(OFFERED_P).alias(OFFERED),
    )


def market_weekly_totals(weekly: DataFrame) -> DataFrame:
    """Weekly market totals per type and city over the whole history."""
    rows = weekly.select(WEEK, DTYPE, CITY, *chosen_measures(weekly))
    return market_by_week(rows, [WEEK])


# ---------------------------------------------------------------------------
# Market totals
# ---------------------------------------------------------------------------


def _window_totals(per_week: DataFrame, scope: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Sum weekly market figures over both windows per ``scope`` + ``keys``."""
    short = _short()
    return per_week.groupBy(*scope, *keys).agg(
        sum_when(short, BOOKED).alias(f"r7_{BOOKED}"),
        sum_when(short, INITIAL).alias(f"r7_{INITIAL}"),
        sum_when(short, OFFERED).alias(f"r7_{OFFERED}"),
        F.sum(BOOKED).alias(f"r28_{BOOKED}"),
        F.sum(INITIAL).alias(f"r28_{INITIAL}"),
        F.sum(OFFERED).alias(f"r28_{OFFERED}"),
        count_when(short).alias(_SHORT_ROWS),
    )


def city_totals_both(market_weeks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per type and city, r7 and r28 market totals and the number of r7 weeks.

    ``market_weeks`` is :func:`market_by_week` over long-window rows keyed by
    scope, week and age.
    """
    return _window_totals(market_weeks, scope, [DTYPE, CITY])


def _city_totals(activity: DataFrame, window: str) -> DataFrame:
    per_week = market_by_week(long_window(activity), [WEEK, AGE])
    both = city_totals_both(per_week)
    if window == "r7":
        both = both.where(F.col(_SHORT_ROWS) > 0)
    return both.select(DTYPE, CITY, *[f"{window}_{m}" for m in (BOOKED, INITIAL, OFFERED)])


def city_totals_r7(weekly: DataFrame) -> DataFrame:
    """r7 market totals per type and city: markets with any row aged 6 days or less."""
    return _city_totals(provider_activity(weekly), "r7")


def city_totals_r28(weekly: DataFrame) -> DataFrame:
    """r28 market totals per type and city, summed over the window's weeks."""
    return _city_totals(provider_activity(weekly), "r28")


def paired_markets(both: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Markets present in both windows, as an inner join on plain equality would keep.

    A NULL type or city never matches, and a market with no r7 rows is absent.
    """
    present = (F.col(_SHORT_ROWS) > 0) & F.col(DTYPE).isNotNull() & F.col(CITY).isNotNull()
    cols = [f"{w}_{m}" for w in ("r7", "r28") for m in (BOOKED, INITIAL, OFFERED)]
    return both.where(present).select(*scope, DTYPE, CITY, *cols)


def city_totals_paired(weekly: DataFrame) -> DataFrame:
    """r7 and r28 market totals side by side, for markets present in both windows."""
    per_week = market_by_week(long_window(provider_activity(weekly)), [WEEK, AGE])
    return paired_markets(city_totals_both(per_week))


def type_totals_both(market_weeks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per doctor type, r7 and r28 market totals across cities.

    r28 sums the weekly collapsed totals. r7 first collapses per city across all
    of the window's weeks together (a max over weeks, not per week), then sums.
    """
    short = _short()
    per_city = market_weeks.groupBy(*scope, DTYPE, CITY).agg(
        max_when(short, BOOKED).alias(f"r7_{BOOKED}"),
        max_when(short, INITIAL).alias(f"r7_{INITIAL}"),
        sum_when(short, OFFERED).alias(f"r7_{OFFERED}"),
        F.sum(BOOKED).alias(f"r28_{BOOKED}"),
        F.sum(INITIAL).alias(f"r28_{INITIAL}"),
        F.sum(OFFERED).alias(f"r28_{OFFERED}"),
        count_when(short).alias(_SHORT_ROWS),
    )
    cols = [f"{w}_{m}" for w in ("r7", "r28") for m in (BOOKED, INITIAL, OFFERED)]
    return per_city.groupBy(*scope, DTYPE).agg(
        *[F.sum(c).alias(c) for c in cols],
        F.sum(_SHORT_ROWS).alias(_SHORT_ROWS),
    )


def _type_totals(weekly: DataFrame, window: str) -> DataFrame:
    per_week = market_by_week(long_window(provider_activity(weekly)), [WEEK, AGE])
    both = type_totals_both(per_week)
    if window == "r7":
        both = both.where(F.col(_SHORT_ROWS) > 0)
    return both.select(DTYPE, *[f"{window}_{m}" for m in (BOOKED, INITIAL, OFFERED)])


def type_totals_r7(weekly: DataFrame) -> DataFrame:
    """r7 market totals per doctor type across all cities."""
    return _type_totals(weekly, "r7")


def type_totals_r28(weekly: DataFrame) -> DataFrame:
    """r28 market totals per doctor type across all cities."""
    return _type_totals(weekly, "r28")


# ---------------------------------------------------------------------------
# Providers' own volumes
# ---------------------------------------------------------------------------


def provider_city_both(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Own volumes per provider and city over both windows, with the r7 row count.

    One group per (user id, id, name, type, city) as spelled, NULLs forming
    groups, so a renamed provider has two groups. ``rows`` are long-window
    activity rows (or their weekly pre-aggregates).
    """
    short = _short()
    return rows.groupBy(*scope, *PROVIDER_CITY_KEYS).agg(
        *[sum_when(short, m).alias(f"r7_{m}") for m in OWN_MEASURES],
        *[F.sum(m).alias(f"r28_{m}") for m in OWN_MEASURES],
        count_when(short).alias(_SHORT_ROWS),
    )


def _provider_city(weekly: DataFrame, window: str) -> DataFrame:
    both = provider_city_both(long_window(provider_activity(weekly)))
    if window == "r7":
        both = both.where(F.col(_SHORT_ROWS) > 0)
    return both.select(*PROVIDER_CITY_KEYS, *[f"{window}_{m}" for m in OWN_MEASURES])


def provider_city_r7(weekly: DataFrame) -> DataFrame:
    """Each provider's own r7 volumes per city."""
    return _provider_city(weekly, "r7")


def provider_city_r28(weekly: DataFrame) -> DataFrame:
    """Each provider's own r28 volumes per city."""
    return _provider_city(weekly, "r28")


def provider_city_row_number(weekly: DataFrame) -> DataFrame:
    """r28 provider-city rows numbered within each doctor id in city order.

    Makes duplicate ids, ids listed under two types and renames visible: the
    order is city, then type, name and user id, ascending with NULLs last.
    """
    rows = provider_city_r28(weekly)
    return number_rows(rows, [DOC_ID], [CITY, DTYPE, NAME, USER], "doctor_row_number")


def provider_both(city_rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Roll provider-city groups up to providers across all cities.

    City counts are counts of distinct non-NULL cities as spelled; since the
    city is part of each input group's key, counting the non-NULL city groups
    (those with r7 rows, for r7) gives them without a distinct aggregate.
    """
    has_short = F.col(_SHORT_ROWS) > 0
    return city_rows.groupBy(*scope, *PROVIDER_KEYS).agg(
        count_when(has_short, CITY).alias("r7_reporting_citys_count_p"),
        *[F.sum(f"r7_{m}").alias(f"r7_{m}") for m in OWN_MEASURES],
        F.count(CITY).alias("r28_reporting_citys_count_p"),
        *[F.sum(f"r28_{m}").alias(f"r28_{m}") for m in OWN_MEASURES],
        F.sum(_SHORT_ROWS).alias(_SHORT_ROWS),
    )


def _provider(weekly: DataFrame, window: str) -> DataFrame:
    both = provider_both(provider_city_both(long_window(provider_activity(weekly))))
    if window == "r7":
        both = both.where(F.col(_SHORT_ROWS) > 0)
    return both.select(
        *PROVIDER_KEYS,
        f"{window}_reporting_citys_count_p",
        *[f"{window}_{m}" for m in OWN_MEASURES],
    )


def provider_r7(weekly: DataFrame) -> DataFrame:
    """Each provider's distinct cities and own volumes across all cities over r7."""
    return _provider(weekly, "r7")


def provider_r28(weekly: DataFrame) -> DataFrame:
    """Each provider's distinct cities and own volumes across all cities over r28."""
    return _provider(weekly, "r28")


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

CITY_SHARE_COLUMNS = [
    USER,
    DTYPE,
    NAME,
    CITY,
    "city_service_counts",
    "r7_net_booked_appointments_p",
    "r7_net_booked_appointments",
    "r7_net_booked_appointments_share",
    "r7_net_initial_booked_appointments_p",
    "r7_net_initial_booked_appointments",
    "r7_net_initial_booked_appointments_share",
    "r7_net_total_appointments_offered",
    "r7_net_offers_from_total_offers_share",
    "r7_net_booked_from_total_appointments_share",
    "r7_net_initial_booked_from_total_appointments_share",
    "r28_net_booked_appointments_p",
    "r28_net_booked_appointments",
    "r28_net_booked_appointments_share",
    "r28_net_initial_booked_appointments_p",
    "r28_net_initial_booked_appointments",
    "r28_net_initial_booked_appointments_share",
    "r28_net_total_appointments_offered_p",
    "r28_net_total_appointments_offered",
    "r28_net_offers_from_total_offers_share",
    "r28_net_booked_from_total_appointments_share",
    "r28_net_initial_booked_from_total_appointments_share",
]


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _share_block(w: str, with_offer_share: bool, with_own_offered: bool) -> list[Column]:
    """The zero-filled volumes and shares of one window, in report order."""
    own_b, own_i, own_o = f"{w}_{BOOKED_P}", f"{w}_{INITIAL_P}", f"{w}_{OFFERED_P}"
    mkt_b, mkt_i, mkt_o = f"{w}_{BOOKED}", f"{w}_{INITIAL}", f"{w}_{OFFERED}"
    cols = [
        _zero(own_b).alias(own_b),
        _zero(mkt_b).alias(mkt_b),
        share_or_zero(own_b, mkt_b).alias(f"{w}_net_booked_appointments_share"),
        _zero(own_i).alias(own_i),
        _zero(mkt_i).alias(mkt_i),
        share_or_zero(own_i, mkt_i).alias(f"{w}_net_initial_booked_appointments_share"),
    ]
    if with_own_offered:
        cols.append(_zero(own_o).alias(own_o))
    cols.append(_zero(mkt_o).alias(mkt_o))
    if with_offer_share:
        cols.append(share_or_null(own_o, mkt_o).alias(f"{w}_net_offers_from_total_offers_share"))
    cols += [
        share_or_zero(own_b, mkt_o).alias(f"{w}_net_booked_from_total_appointments_share"),
        share_or_zero(own_i, mkt_o).alias(f"{w}_net_initial_booked_from_total_appointments_share"),
    ]
    return cols


def city_share_from(
    provider_rows: DataFrame,
    market_weeks: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the city share report from long-window provider rows and weekly markets.

    One row per r28 provider-city group. Its r7 own volumes come from r7 groups
    with equal id, type and city (one row per match, so a rename inside the
    window repeats them); market totals attach only to markets present in both
    windows.
    """
    both = materialize(provider_city_both(provider_rows, scope))
    long = both.select(*scope, *PROVIDER_CITY_KEYS, *[f"r28_{m}" for m in OWN_MEASURES])
    short = both.where(F.col(_SHORT_ROWS) > 0).select(
        *scope, DOC_ID, DTYPE, CITY, *[f"r7_{m}" for m in OWN_MEASURES]
    )
    markets = paired_markets(city_totals_both(market_weeks, scope), scope)
    joined = attach_totals(
        join_optional(long, short, [*scope, DOC_ID, DTYPE, CITY]), markets, [*scope, DTYPE, CITY]
    )
    counted = running_count(joined, [*scope, USER], CITY, "city_service_counts")
    return counted.select(
        *scope,
        USER,
        DTYPE,
        NAME,
        CITY,
        "city_service_counts",
        *_share_block("r7", with_offer_share=True, with_own_offered=False),
        *_share_block("r28", with_offer_share=True, with_own_offered=True),
    )


def report_city_share(weekly: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Each provider's share of its city market over the r7 and r28 windows.

    The windows end at ``anchor``, by default the table's anchor week.

    One row per provider-city group of the long window (user id, id, name,
    type, city as spelled); shares are 0 where the market is 0 or missing,
    except the offered share, which is NULL then. ``city_service_counts``
    counts the provider's rows whose city sorts at or before this one.
    """
    rows = materialize(window_slice(recent_activity(weekly, anchor)))
    return city_share_from(rows, market_by_week(rows, [WEEK, AGE]))


PROVIDER_SHARE_COLUMNS = [
    DTYPE,
    DOC_ID,
    "doctor_row_number",
    NAME,
    USER,
    "r7_reporting_citys_count_p",
    "r7_net_booked_appointments_p",
    "r7_net_booked_appointments",
    "r7_net_booked_appointments_share",
    "r7_net_initial_booked_appointments_p",
    "r7_net_initial_booked_appointments",
    "r7_net_initial_booked_appointments_share",
    "r7_net_total_appointments_offered_p",
    "r7_net_total_appointments_offered",
    "r7_net_booked_from_total_appointments_share",
    "r7_net_initial_booked_from_total_appointments_share",
    "r28_reporting_citys_count_p",
    "r28_net_booked_appointments_p",
    "r28_net_booked_appointments",
    "r28_net_booked_appointments_share",
    "r28_net_initial_booked_appointments_p",
    "r28_net_initial_booked_appointments",
    "r28_net_initial_booked_appointments_share",
    "r28_net_total_appointments_offered_p",
    "r28_net_total_appointments_offered",
    "r28_net_booked_from_total_appointments_share",
    "r28_net_initial_booked_from_total_appointments_share",
]


def roster_display_keys(roster: DataFrame) -> DataFrame:
    """Display name and typed user key for every roster row, repeats included."""
    return roster.select(
        DOC_ID,
        DTYPE,
        display_name("first_name", "last_name").alias(NAME),
        typed_key(DTYPE, DOC_ID).alias(USER),
    )


def provider_share_from(
    provider_rows: DataFrame,
    market_weeks: DataFrame,
    roster: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the provider share report from long-window rows, weekly markets and the roster.

    One row per roster row, r28 provider group and r7 provider group (or none)
    with equal id and type; roster rows with no r28 activity drop. Market totals
    are per type and include providers missing from the roster.
    """
    providers = materialize(provider_both(provider_city_both(provider_rows, scope), scope))
    r28_cols = ["r28_reporting_citys_count_p", *[f"r28_{m}" for m in OWN_MEASURES]]
    r7_cols = ["r7_reporting_citys_count_p", *[f"r7_{m}" for m in OWN_MEASURES]]
    long = providers.select(*scope, DOC_ID, DTYPE, *r28_cols)
    short = providers.where(F.col(_SHORT_ROWS) > 0).select(*scope, DOC_ID, DTYPE, *r7_cols)
    markets = type_totals_both(market_weeks, scope).drop(_SHORT_ROWS)
    listed = roster_display_keys(roster)
    joined = attach_totals(
        join_optional(join_matched(listed, long, [DOC_ID, DTYPE]), short, [*scope, DOC_ID, DTYPE]),
        markets,
        [*scope, DTYPE],
    )
    body = []
    for w in ("r7", "r28"):
        body.append(_zero(f"{w}_reporting_citys_count_p").alias(f"{w}_reporting_citys_count_p"))
        body += _share_block(w, with_offer_share=False, with_own_offered=True)
    shaped = joined.select(*scope, DTYPE, DOC_ID, NAME, USER, *body)
    order = [c for c in PROVIDER_SHARE_COLUMNS if c not in (DOC_ID, "doctor_row_number")]
    numbered = number_rows(shaped, [*scope, DOC_ID], order, "doctor_row_number")
    return numbered.select(*scope, *PROVIDER_SHARE_COLUMNS)


def report_provider_share(weekly: DataFrame, roster: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Each listed provider's share of its whole type market over r7 and r28.

    The windows end at ``anchor``, by default the table's anchor week.

    Names and user keys are rebuilt from the roster; ``doctor_row_number``
    numbers the rows of a doctor id by type, name and then the other columns.
    """
    rows = materialize(window_slice(recent_activity(weekly, anchor)))
    return provider_share_from(rows, market_by_week(rows, [WEEK, AGE]), roster)


def city_market_concentration(weekly: DataFrame) -> DataFrame:
    """Concentration of each city market over the long window.

    Per (doctor type, city): the providers active there, a renamed one counted
    once; the market's booked total; the Herfindahl index of their shares of
    booked appointments and the largest of these shares; and the index of their
    shares of offered ones. Shares are of the market's total, and NULL where
    that is 0 or missing.
    """
    rows = long_window(provider_activity(weekly))
    own = provider_city_both(rows).groupBy(DTYPE, CITY, DOC_ID).agg(
        F.sum(f"r28_{BOOKED}_p").alias("booked"), F.sum(f"r28_{OFFERED}_p").alias("offered"))
    markets = city_totals_both(market_by_week(rows, [WEEK, AGE])).select(
        F.col(DTYPE).alias("_type"), F.col(CITY).alias("_city"), f"r28_{BOOKED}", f"r28_{OFFERED}")
    same = F.col(DTYPE).eqNullSafe(F.col("_type")) & F.col(CITY).eqNullSafe(F.col("_city"))
    part = lambda own_column, total: F.try_divide(F.coalesce(own_column, F.lit(0)), F.nullif(total, F.lit(0)))
    booked, offered = part("booked", f"r28_{BOOKED}"), part("offered", f"r28_{OFFERED}")
    return own.join(markets, same).groupBy(DTYPE, CITY).agg(
        F.count(F.lit(1)).alias("providers"),
        F.first(f"r28_{BOOKED}").alias("r28_net_booked_appointments"),
        F.sum(booked * booked).alias("r28_booked_share_hhi"),
        F.max(booked).alias("r28_top_booked_share"),
        F.sum(offered * offered).alias("r28_offer_share_hhi"),
    )
