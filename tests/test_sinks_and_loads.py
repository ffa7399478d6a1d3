"""Table writers, resumable backfills and the provider load upsert."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from panelscope.plans import history, provider_loads
from panelscope.plans import weekly_ops as wo
from panelscope.sources.sinks import append_new_keys, merge_partitions, write_snapshot
from panelscope.sources.tables import read_table
from tests.builders import table
from tests.compare import assert_same_rows, rows_of_spark


def _odd(spark, data_dir, name):
    return read_table(spark, os.path.join(data_dir, "odd"), name)


def test_landing_views_twice_adds_no_duplicates(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "views")
    landed = wo.landed_views(_odd(spark, data_dir, "schedule_views"))
    append_new_keys(landed, out, ["view_id"], wo.WEEK)
    append_new_keys(landed, out, ["view_id"], wo.WEEK)
    stored = spark.read.parquet(out)
    assert stored.count() == landed.count() == stored.select("view_id").distinct().count()
    late = stored.where(F.to_date("schedule_viewed_event_date_utc") > F.col(wo.WEEK))
    assert late.count() == 0


def test_snapshot_and_partition_merge(spark, data_dir):
    root = tempfile.mkdtemp(prefix="sinks-")
    card = wo.weekly_capacity(_odd(spark, data_dir, "slot_capacity"))
    write_snapshot(card, os.path.join(root, "snap"))
    write_snapshot(card, os.path.join(root, "snap"))
    assert spark.read.parquet(os.path.join(root, "snap")).count() == card.count()
    merge_partitions(card, os.path.join(root, "merged"), [wo.WEEK])
    one_week = card.orderBy(wo.WEEK).limit(1).withColumn("hours_booked_dentist", F.lit(-1.0))
    merge_partitions(one_week, os.path.join(root, "merged"), [wo.WEEK])
    stored = spark.read.parquet(os.path.join(root, "merged"))
    assert stored.count() == card.count()
    assert stored.where("hours_booked_dentist = -1.0").count() == 1


def test_history_backfill_resumes_and_redoes_one_anchor(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="history-"), "city_share")
    weekly = _odd(spark, data_dir, "provider_weekly")
    anchors = history.anchor_weeks(weekly)
    first = anchors.orderBy("anchor_week").limit(3)
    built = history.write_history(lambda a: history.city_share_history(weekly, a), first, out, anchors_per_job=2)
    assert built == 3
    rest = history.write_history(lambda a: history.city_share_history(weekly, a), anchors, out, anchors_per_job=60)
    assert rest == anchors.count() - 3
    again = history.write_history(lambda a: history.city_share_history(weekly, a), anchors, out)
    assert again == 0
    stored = spark.read.parquet(out)
    want = history.city_share_history(weekly)
    assert stored.count() == want.count()


def test_upsert_keeps_the_line_of_the_newest_load(spark, data_dir):
    lines = _odd(spark, data_dir, "provider_weekly_loads")
    key = provider_loads.LOAD_KEY
    want = (
        lines.toPandas().sort_values(["load_number", "line_id"])
        .drop_duplicates(key, keep="last").sort_values("line_id")
    )
    got = provider_loads.provider_weekly_upsert(lines).toPandas().sort_values("line_id")
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True), check_dtype=False)


def test_loads_in_any_order_and_repeated_give_the_same_table(spark, data_dir):
    lines = _odd(spark, data_dir, "provider_weekly_loads")
    path = os.path.join(tempfile.mkdtemp(prefix="loads-"), "kept")
    middle = lines.agg(F.percentile_approx("load_number", 0.5)).first()[0]
    older, newer = lines.where(F.col("load_number") <= middle), lines.where(F.col("load_number") > middle)
    for load in (newer, older, newer):
        provider_loads.merge_load(spark, load, path)
    kept = spark.read.parquet(path).select(*lines.columns)
    assert_same_rows(rows_of_spark(kept), rows_of_spark(provider_loads.provider_weekly_upsert(lines)))


def test_load_history_lists_restated_figures(spark):
    week = {"reporting_week_ending": dt.date(2021, 1, 3), "doctor_id": 1, "doctor_type": "Dentist"}
    booked = "net_booked_appointments_therapy"
    lines = table(spark, "provider_weekly_loads", [
        week | {"load_number": 3, "line_id": 9, booked: None},
        week | {"load_number": 1, "line_id": 1, booked: 5},
        week | {"load_number": 2, "line_id": 3, booked: 5, "full_name": "renamed"},
        week | {"load_number": 3, "line_id": 8, booked: 7},
        week | {"load_number": 3, "line_id": 9, booked: None},
    ])
    rows = provider_loads.provider_weekly_load_history(lines).collect()
    assert [(r.load_number, r.previous_load_number, r.measure, r.old_value, r.new_value) for r in rows] == [
        (3, 2, booked, 5, None)]
