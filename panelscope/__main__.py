"""Command line for the writer jobs: ``python -m panelscope JOB TABLES OUT``.

``JOB`` is one of the writers below, ``TABLES`` the folder of input tables
and ``OUT`` the table to write. With ``spark-submit`` the cluster's session
settings apply; the session is only created here, never configured beyond
its application name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelscope import jobs

WRITERS = {
    "write_city_share": jobs.write_city_share,
    "write_provider_share": jobs.write_provider_share,
    "write_weekly_ops": jobs.write_weekly_ops,
    "land_schedule_views": jobs.land_schedule_views,
    "merge_provider_load": jobs.merge_provider_load,
    "upsert_bookings_current": jobs.upsert_bookings_current,
    "write_no_show_model": jobs.write_no_show_model,
    "write_visit_weeks": jobs.write_visit_weeks,
    "write_wait_summaries": jobs.write_wait_summaries,
    "write_dashboard_release": jobs.write_dashboard_release,
    "write_shareable_copy": jobs.write_shareable_copy,
    "backfill_city_share_history": jobs.backfill_city_share_history,
    "backfill_provider_share_history": jobs.backfill_provider_share_history,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelscope", description="Run a panelscope writer job.")
    parser.add_argument("job", choices=sorted(WRITERS))
    parser.add_argument("tables", help="folder holding the input tables, one Parquet dataset each")
    parser.add_argument("out", help="path of the table to write")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"panelscope {args.job}").getOrCreate()
    WRITERS[args.job](spark, args.tables, args.out)


if __name__ == "__main__":
    main()
