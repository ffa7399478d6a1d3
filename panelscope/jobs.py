"""Jobs over a folder of tables: each reads what it needs and returns its DataFrame.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per table (``provider_weekly.parquet`` and so on), reads the tables it
needs with their declared schemas and returns a lazy DataFrame. Writing the
result is left to the caller or to :mod:`panelscope.sources.sinks`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelscope.plans import (
    aliases, booking_history, dashboards, demand_forecast, history, market_breaks as breaks, no_show_risk as risk, patients, provider_loads,
    spellings, wait_percentiles as waits, market_share as ms, weekly_ops as wo,
)
from panelscope.sources import sinks
from panelscope.sources.sinks import checkpointed
from panelscope.sources.tables import SCHEMAS, read_table, table_path
from panelscope.streaming.bookings import merge_batch, next_batch


def _weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_weekly")


def _roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_roster")


def provider_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider-week-city rows with their age from the anchor and chosen measures."""
    return ms.provider_activity(_weekly(spark, base_dir))


def data_anchor_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anchor week the share reports measure their windows from."""
    return ms.data_anchor_week(_weekly(spark, base_dir))


def city_totals_r7(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market totals per type and city over the short window."""
    return ms.city_totals_r7(_weekly(spark, base_dir))


def city_totals_r28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market totals per type and city over the long window."""
    return ms.city_totals_r28(_weekly(spark, base_dir))


def city_totals_paired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both windows' market totals for markets present in both."""
    return ms.city_totals_paired(_weekly(spark, base_dir))


def provider_city_r7(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own volumes per provider and city over the short window."""
    return ms.provider_city_r7(_weekly(spark, base_dir))


def provider_city_r28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own volumes per provider and city over the long window."""
    return ms.provider_city_r28(_weekly(spark, base_dir))


def provider_city_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-window provider-city rows numbered within each doctor id."""
    return ms.provider_city_row_number(_weekly(spark, base_dir))


def type_totals_r7(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market totals per type across cities over the short window."""
    return ms.type_totals_r7(_weekly(spark, base_dir))


def type_totals_r28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market totals per type across cities over the long window."""
    return ms.type_totals_r28(_weekly(spark, base_dir))


def provider_r7(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities served and own volumes per provider over the short window."""
    return ms.provider_r7(_weekly(spark, base_dir))


def provider_r28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities served and own volumes per provider over the long window."""
    return ms.provider_r28(_weekly(spark, base_dir))


def market_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly market totals per type and city over the whole history."""
    return ms.market_weekly_totals(_weekly(spark, base_dir))


def roster_display_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display names and typed user keys of every roster row."""
    return ms.roster_display_keys(_roster(spark, base_dir))


def report_city_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city market share report."""
    return ms.report_city_share(_weekly(spark, base_dir))


def report_provider_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider (type market) share report."""
    return ms.report_provider_share(_weekly(spark, base_dir), _roster(spark, base_dir))


def city_share_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city share report as it read at the end of every reporting week."""
    return history.city_share_history(_weekly(spark, base_dir))


def provider_share_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider share report as it read at the end of every reporting week."""
    return history.provider_share_history(_weekly(spark, base_dir), _roster(spark, base_dir))


def weekly_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly hours booked, unused and offered, and utilization."""
    return wo.weekly_capacity(read_table(spark, base_dir, "slot_capacity"))


def weekly_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean waits to the next free slot by segment."""
    return wo.weekly_wait(read_table(spark, base_dir, "schedule_views"))


def weekly_state_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean waits by segment and booking state."""
    return wo.weekly_state_wait(read_table(spark, base_dir, "schedule_views"))


def weekly_wait_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly counts of states whose mean wait exceeds 72 hours."""
    return wo.weekly_wait_breaches(read_table(spark, base_dir, "schedule_views"))


def schedule_views_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schedule views once each, labelled with their reporting week."""
    return wo.landed_views(read_table(spark, base_dir, "schedule_views"))


def bookings_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every booking."""
    return wo.bookings_current(read_table(spark, base_dir, "bookings"))


def weekly_no_show(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly no-show rates of current bookings."""
    return wo.weekly_no_show(read_table(spark, base_dir, "bookings"))


def weekly_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly network size and hours offered per doctor."""
    return wo.weekly_network(read_table(spark, base_dir, "network_weekly"))


def weekly_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly active subscribers net of employer-disengaged ones."""
    return wo.weekly_members(read_table(spark, base_dir, "subscribers_weekly"))


def report_weekly_ops(spark: SparkSession, base_dir: str, since: str = wo.DEFAULT_SINCE) -> DataFrame:
    """The weekly operations scorecard from ``since`` on, newest first."""
    return wo.report_weekly_ops(
        read_table(spark, base_dir, "slot_capacity"),
        read_table(spark, base_dir, "schedule_views"),
        read_table(spark, base_dir, "bookings"),
        read_table(spark, base_dir, "network_weekly"),
        read_table(spark, base_dir, "subscribers_weekly"),
        since,
    )


def provider_weekly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """All weekly loads merged into one row per week, provider and city, newest load winning."""
    return provider_loads.provider_weekly_upsert(read_table(spark, base_dir, "provider_weekly_loads"))


def provider_weekly_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every figure that a weekly load restated, with its old and new value."""
    return provider_loads.provider_weekly_load_history(read_table(spark, base_dir, "provider_weekly_loads"))


def weekly_wait_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean hours to the next free slot per provider, overall and by segment."""
    return wo.weekly_wait_by_provider(read_table(spark, base_dir, "schedule_views"))


def city_market_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl concentration and top share of each city market over the long window."""
    return ms.city_market_concentration(_weekly(spark, base_dir))


def provider_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of each provider's long-window shares in each city."""
    return history.provider_share_trend(city_share_snapshot_history(spark, base_dir))


def provider_panel_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and returning patients per provider and week, and the panel's size so far."""
    return patients.provider_panel_growth(read_table(spark, base_dir, "bookings"))


def view_booking_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of schedule views followed by a booking, by week, booking type and wait."""
    return patients.view_booking_conversion(
        read_table(spark, base_dir, "schedule_views"), read_table(spark, base_dir, "bookings"))


def city_spelling_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a city with the standard one."""
    return spellings.city_spelling_map(_weekly(spark, base_dir))


def misspelled_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values that the reports leave out because they nearly match a segment's spelling."""
    return spellings.misspelled_segments({name: read_table(spark, base_dir, name) for name in spellings.SEGMENT_VALUES})


def no_show_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest four weeks of bookings with their chance of a no-show.

    The model is kept in a new folder below the session's checkpoint folder and
    scores from there, as it would score new bookings.
    """
    current = checkpointed(wo.bookings_current(read_table(spark, base_dir, "bookings")))
    path = f"{sinks.work_dir(spark)}/no-show-model-{uuid.uuid4().hex}"
    risk.fit_no_show_model(current).save(path)
    return risk.no_show_risk(current, risk.NoShowModel.load(spark, path))


def market_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked appointments of each city market in the next four weeks, with a backtest."""
    return demand_forecast.market_demand_forecast(_weekly(spark, base_dir))


def booking_status_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """No-show rates as they were known at the end of every week."""
    return booking_history.booking_status_as_of(read_table(spark, base_dir, "bookings"))


def schedule_view_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients' visits to the site, with the providers they compare and the shortest wait they see."""
    return patients.schedule_view_sessions(read_table(spark, base_dir, "schedule_views"))


def time_to_return_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of patients back for another visit within any number of days, per provider type."""
    return patients.time_to_return_visit(read_table(spark, base_dir, "bookings"))


def state_demand_and_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly patients who got no appointment beside the hours left open, per state and provider type."""
    return patients.state_demand_and_capacity(*(
        read_table(spark, base_dir, name) for name in ("schedule_views", "bookings", "slot_capacity", "provider_roster")))


def patient_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different patients seen in any span of weeks, per provider type, answered from a kept summary."""
    return patients.patient_reach(checkpointed(patients.visit_weeks(read_table(spark, base_dir, "bookings"))))


def wait_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median and 90th percentile of hours to the next free slot per state, from kept summaries."""
    return waits.wait_percentiles(checkpointed(waits.wait_summaries(read_table(spark, base_dir, "schedule_views"))))


def market_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which a city market's bookings moved to a new level."""
    return breaks.market_breaks(_weekly(spark, base_dir))


def dashboard_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """All dashboard reports built and released together, with each one's rows, latest week and control total.

    The release goes to a new folder below the session's checkpoint folder.
    """
    root = f"{sinks.work_dir(spark)}/dashboards-{uuid.uuid4().hex}"
    return dashboards.release_summary(spark, dashboards.release_dashboards(spark, base_dir, root))


def shareable_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider table of a copy of all tables in which aliases stand for people, cities and ids.

    The copy goes to a new folder below the session's checkpoint folder.
    """
    out = f"{sinks.work_dir(spark)}/shareable-{uuid.uuid4().hex}"
    write_shareable_copy(spark, base_dir, out)
    return _weekly(spark, out)


# ---------------------------------------------------------------------------
# Writers: run a job and store its result the way its table is kept.
# ---------------------------------------------------------------------------


def write_city_share(spark: SparkSession, base_dir: str, out: str) -> None:
    """Replace the city share report table at ``out``; a rerun writes the same table."""
    sinks.write_snapshot(report_city_share(spark, base_dir), out)


def write_provider_share(spark: SparkSession, base_dir: str, out: str) -> None:
    """Replace the provider share report table at ``out``."""
    sinks.write_snapshot(report_provider_share(spark, base_dir), out)


def write_weekly_ops(spark: SparkSession, base_dir: str, out: str, since: str = wo.DEFAULT_SINCE) -> None:
    """Merge the scorecard into the table at ``out`` by reporting week."""
    sinks.merge_rows(report_weekly_ops(spark, base_dir, since), out, [wo.WEEK])


def land_schedule_views(spark: SparkSession, base_dir: str, out: str) -> None:
    """Land views once each into ``out``, partitioned by their event week.

    Views already landed (by id) are skipped, so a rerun or a restart after a
    stop adds no duplicates, and late views go to their event week.
    """
    landed = wo.landed_views(read_table(spark, base_dir, "schedule_views"))
    sinks.append_new_keys(landed, out, ["view_id"], wo.WEEK)


def merge_provider_load(spark: SparkSession, base_dir: str, out: str) -> None:
    """Merge the loads in ``base_dir`` into the kept provider table at ``out``."""
    provider_loads.merge_load(spark, read_table(spark, base_dir, "provider_weekly_loads"), out)


def write_no_show_model(spark: SparkSession, base_dir: str, out: str) -> None:
    """Fit the no-show model to the bookings in ``base_dir`` and store it in the new folder ``out``."""
    risk.fit_no_show_model(checkpointed(wo.bookings_current(read_table(spark, base_dir, "bookings")))).save(out)


def write_visit_weeks(spark: SparkSession, base_dir: str, out: str) -> None:
    """Replace the summary at ``out`` from which the patients of any span of weeks are counted."""
    sinks.write_snapshot(patients.visit_weeks(read_table(spark, base_dir, "bookings")), out)


def write_wait_summaries(spark: SparkSession, base_dir: str, out: str) -> None:
    """Merge the wait sketches of the weeks in ``base_dir`` into the table at ``out``, replacing those weeks."""
    sinks.merge_partitions(waits.wait_summaries(read_table(spark, base_dir, "schedule_views")), out, [wo.WEEK])


def write_dashboard_release(spark: SparkSession, base_dir: str, out: str) -> None:
    """Build all dashboard reports and make them the current release below ``out``, together or not at all."""
    dashboards.release_dashboards(spark, base_dir, out)


def write_shareable_copy(spark: SparkSession, base_dir: str, out: str, secret: str | None = None) -> None:
    """Write a copy of all tables to ``out``, with aliases for people, cities and ids.

    ``secret`` is where the aliases' secret is kept, outside the copy; by
    default in the session's checkpoint folder. It is made if there is none.
    """
    secret = secret or f"{sinks.work_dir(spark)}/alias-secret"
    if f"{secret}/".startswith(f"{out.rstrip('/')}/"):
        raise ValueError("keep the secret outside the folder that is shared")
    key = aliases.alias_secret(spark, secret)
    providers = aliases.provider_aliases(_roster(spark, base_dir), key).persist()
    try:
        providers.count()  # now Spark knows the size when it plans the joins
        for name in SCHEMAS:
            copy = aliases.with_aliases(read_table(spark, base_dir, name), key, providers)
            sinks.write_snapshot(copy, table_path(out, name))
    finally:
        providers.unpersist()


def backfill_city_share_history(spark: SparkSession, base_dir: str, out: str) -> int:
    """Write every weekly city share snapshot to ``out``, resuming where a stopped run was."""
    weekly = _weekly(spark, base_dir)
    return history.write_history(
        lambda anchors: history.city_share_history(weekly, anchors), history.anchor_weeks(weekly), out
    )


def backfill_provider_share_history(spark: SparkSession, base_dir: str, out: str) -> int:
    """Write every weekly provider share snapshot to ``out``, resuming where a stopped run was."""
    weekly, roster = _weekly(spark, base_dir), _roster(spark, base_dir)
    return history.write_history(
        lambda anchors: history.provider_share_history(weekly, roster, anchors),
        history.anchor_weeks(weekly),
        out,
    )


def upsert_bookings_current(spark: SparkSession, base_dir: str, out: str) -> None:
    """Upsert the bookings log in ``base_dir`` into the current-bookings table at ``out``.

    A stored booking is replaced only by a row with a greater ``updated_at``;
    applying rows already applied changes nothing. The table is partitioned by
    start week, so only the weeks the rows touch are rewritten.
    """
    merge_batch(read_table(spark, base_dir, "bookings"), out, next_batch(spark, out))
