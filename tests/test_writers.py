"""Job writers store results the way their tables are kept, and reruns converge."""

from __future__ import annotations

import os
import tempfile

from panelscope import jobs
from tests.compare import assert_same_rows, rows_of_spark


def test_writers_rerun_to_the_same_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="writers-")
    for _ in range(2):
        jobs.write_city_share(spark, base, os.path.join(root, "city"))
        jobs.write_weekly_ops(spark, base, os.path.join(root, "ops"), since="2020-01-01")
        jobs.land_schedule_views(spark, base, os.path.join(root, "views"))
        jobs.merge_provider_load(spark, base, os.path.join(root, "kept"))
    city = spark.read.parquet(os.path.join(root, "city"))
    assert_same_rows(rows_of_spark(city), rows_of_spark(jobs.report_city_share(spark, base)))
    ops = spark.read.parquet(os.path.join(root, "ops")).select(*jobs.report_weekly_ops(spark, base).columns)
    assert_same_rows(rows_of_spark(ops), rows_of_spark(jobs.report_weekly_ops(spark, base, since="2020-01-01")))
    views = spark.read.parquet(os.path.join(root, "views"))
    assert views.count() == views.select("view_id").distinct().count()
    kept = spark.read.parquet(os.path.join(root, "kept"))
    assert kept.count() == jobs.provider_weekly_upsert(spark, base).count()


def test_backfill_resumes(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "hist")
    built = jobs.backfill_provider_share_history(spark, base, out)
    assert built > 0
    again = jobs.backfill_provider_share_history(spark, base, out)
    stored = spark.read.parquet(out)
    assert stored.count() == jobs.provider_share_snapshot_history(spark, base).count()
    # Only weeks that have no report rows, and so no partition, are tried again.
    assert again == built - stored.select("anchor_week").distinct().count() < built


def test_bookings_upsert_is_idempotent_and_newer_wins(spark, data_dir):
    from panelscope.streaming.bookings import read_current

    base = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="current-"), "current")
    jobs.upsert_bookings_current(spark, base, out)
    jobs.upsert_bookings_current(spark, base, out)
    assert_same_rows(rows_of_spark(read_current(spark, out)), rows_of_spark(jobs.bookings_current(spark, base)))


def test_command_line_runs_a_writer(spark, data_dir):
    from panelscope.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "provider_share")
    main(["write_provider_share", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.report_provider_share(spark, os.path.join(data_dir, "sf0.001")).count()
