"""The three dashboard reports, built from one state of the data and released together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.plans import market_share as ms
from panelscope.plans import provider_loads
from panelscope.plans import weekly_ops as wo
from panelscope.sources.releases import new_release, publish, read_released
from panelscope.sources.sinks import merge_partitions, write_snapshot
from panelscope.sources.tables import SCHEMAS, read_table, table_path

WEEKLY = "provider_weekly"
#: The figures that a report's control total adds up.
CONTROLS = {
    "report_city_share": [f"r28_{ms.BOOKED}_p"],
    "report_provider_share": [f"r28_{ms.BOOKED}_p"],
    "report_weekly_ops": ["hours_booked_dentist", "hours_booked_pediatricians"],
}


def release_dashboards(spark: SparkSession, base_dir: str, root: str) -> str:
    """Build all reports from the tables in ``base_dir``, release them below ``root`` and return their folder.

    The merged provider loads are written first, by week, as a table of the
    release: both share reports read only their window of it, and a released
    share can be traced to the figures behind it.
    """
    release = new_release()
    folder = f"{root}/{release}"
    loads = read_table(spark, base_dir, "provider_weekly_loads")
    merged = provider_loads.provider_weekly_upsert(loads).select(*SCHEMAS[WEEKLY].fieldNames())
    merge_partitions(merged, table_path(folder, WEEKLY), [ms.WEEK])
    weekly = merged_weekly(spark, folder)
    reports = {
        "report_city_share": ms.report_city_share(weekly),
        "report_provider_share": ms.report_provider_share(weekly, read_table(spark, base_dir, "provider_roster")),
        "report_weekly_ops": wo.report_weekly_ops(*(
            read_table(spark, base_dir, name)
            for name in ("slot_capacity", "schedule_views", "bookings", "network_weekly", "subscribers_weekly"))),
    }
    for name, report in reports.items():
        write_snapshot(report, f"{folder}/{name}")
    publish(spark, root, release)
    return folder


def merged_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The merged provider table that the release in ``folder`` was built from."""
    return read_table(spark, folder, WEEKLY, SCHEMAS[WEEKLY].fieldNames())


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, latest week and control total of each report in a release, to compare with the last one."""
    newest = merged_weekly(spark, folder).agg(F.max(ms.TABLE_MAX)).scalar()
    lines = []
    for name, figures in CONTROLS.items():
        report = read_released(spark, folder, name)
        # A row counts if it has any of the figures; a report without figures has no total.
        total = F.when(F.coalesce(*figures).isNotNull(), sum(F.coalesce(f, F.lit(0)) for f in figures))
        lines.append(report.agg(
            F.lit(name).alias("report_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.max(wo.WEEK) if wo.WEEK in report.columns else F.first(newest)).alias("latest_week"),
            F.sum(total.cast("double")).alias("control_total"),
        ))
    return reduce(DataFrame.unionByName, lines)
