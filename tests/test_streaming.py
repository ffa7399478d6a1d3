"""Streaming jobs: restarts, late files and re-delivered copies converge on the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from panelscope.plans import weekly_ops as wo
from panelscope.sources.tables import read_table
from panelscope.streaming import bookings as sb
from panelscope.streaming import views as sv
from panelscope.streaming.sources import read_stream
from panelscope.streaming.tables import read_latest
from tests.compare import assert_same_rows, rows_of_spark


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in row order (arrival order)."""
    data = pq.read_table(src)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="panelscope-stream-")


def _arrive(paths: list[str], folder: str) -> None:
    """Copy staged files into the streamed folder, as if they had just landed."""
    for p in paths:
        shutil.copy(p, os.path.join(folder, os.path.basename(p)))


def _stage(data_dir: str, table: str, run_dir: str, parts: int = 3) -> tuple[list[str], str]:
    staged = os.path.join(run_dir, "staged")
    os.makedirs(staged)
    files = _split(os.path.join(data_dir, "odd", f"{table}.parquet"), staged, parts)
    landing = os.path.join(run_dir, "landing", f"{table}.parquet")
    os.makedirs(landing)
    return files, landing


def test_weekly_wait_stream_resumes_and_ignores_copies(spark, data_dir, run_dir):
    files, landing = _stage(data_dir, "schedule_views", run_dir)
    base = os.path.dirname(landing)
    wait, progress = os.path.join(run_dir, "wait"), os.path.join(run_dir, "progress")

    def run():
        views = read_stream(spark, base, "schedule_views", max_files_per_trigger=1)
        sv.start_weekly_wait(views, wait, progress, available_now=True).awaitTermination()

    _arrive(files[:2], landing)
    run()
    _arrive(files[2:], landing)
    shutil.copy(files[0], os.path.join(landing, "redelivered.parquet"))
    run()
    want = wo.weekly_wait(read_table(spark, os.path.join(data_dir, "odd"), "schedule_views"))
    got = read_latest(spark, wait, sv.WAIT_TABLE_COLUMNS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*sv.WAIT_TABLE_COLUMNS)))


def test_state_breaches_stream_matches_batch(spark, data_dir, run_dir):
    files, landing = _stage(data_dir, "schedule_views", run_dir)
    base = os.path.dirname(landing)
    state, breaches = os.path.join(run_dir, "state"), os.path.join(run_dir, "breaches")
    _arrive(files, landing)
    views = read_stream(spark, base, "schedule_views", max_files_per_trigger=1)
    sv.start_wait_tables(
        views, os.path.join(run_dir, "p"), state_path=state, breaches_path=breaches,
        wait_path=os.path.join(run_dir, "wait"), available_now=True,
    ).awaitTermination()
    batch_views = read_table(spark, os.path.join(data_dir, "odd"), "schedule_views")
    want = wo.weekly_wait_breaches(batch_views)
    got = read_latest(spark, breaches, [wo.WEEK, *wo.BREACH_COLUMNS])
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    got_state = read_latest(spark, state, sv.STATE_TABLE_COLUMNS)
    assert_same_rows(rows_of_spark(got_state), rows_of_spark(wo.weekly_state_wait(batch_views)))
    got_wait = read_latest(spark, os.path.join(run_dir, "wait"), sv.WAIT_TABLE_COLUMNS)
    assert_same_rows(rows_of_spark(got_wait), rows_of_spark(wo.weekly_wait(batch_views)))


def test_bookings_stream_newer_wins_across_restarts(spark, data_dir, run_dir):
    files, landing = _stage(data_dir, "bookings", run_dir, parts=4)
    base = os.path.dirname(landing)
    current, progress = (os.path.join(run_dir, n) for n in ("current", "progress"))

    def run():
        stream = read_stream(spark, base, "bookings", max_files_per_trigger=1)
        sb.start_current_bookings(stream, current, progress, available_now=True).awaitTermination()

    # Later files first: older status rows arriving afterwards must not win.
    _arrive(files[2:], landing)
    run()
    _arrive(files[:2], landing)
    shutil.copy(files[3], os.path.join(landing, "redelivered.parquet"))
    run()
    batch = read_table(spark, os.path.join(data_dir, "odd"), "bookings")
    assert_same_rows(rows_of_spark(sb.read_current(spark, current)), rows_of_spark(wo.bookings_current(batch)))
    assert_same_rows(rows_of_spark(sb.read_rates(spark, current)), rows_of_spark(wo.weekly_no_show(batch)))


def test_replayed_batch_changes_nothing(spark, data_dir, run_dir):
    batch = read_table(spark, os.path.join(data_dir, "odd"), "bookings")
    current = os.path.join(run_dir, "current")
    sink = sb.current_bookings_sink(current)
    sink(batch, 0)
    first = rows_of_spark(sb.read_current(spark, current))
    sink(batch, 0)
    assert_same_rows(rows_of_spark(sb.read_current(spark, current)), first)
    assert_same_rows(rows_of_spark(sb.read_rates(spark, current)), rows_of_spark(wo.weekly_no_show(batch)))


def test_batch_run_again_after_a_stop_counts_each_booking_once(spark, run_dir):
    """A stop after the rows but before the list of weeks leaves the earlier state, and a replay completes it."""
    import datetime as dt

    from tests.builders import table

    def rows(start, status, updated):
        return table(spark, "bookings", [{
            "booking_id": 1, "booking_start_date_utc": dt.datetime.fromisoformat(start), "status": status,
            "doctor_id": 1, "doctor_type": "Dentist", "booking_sequence_type": "initial", "subscriber_id": 1,
            "updated_at": dt.datetime.fromisoformat(updated)}])

    current = os.path.join(run_dir, "current")
    sink = sb.current_bookings_sink(current)
    sink(rows("2021-01-05 09:00:00", "no-showed", "2021-01-01 00:00:00"), 0)
    moved = rows("2021-02-02 09:00:00", "no-showed", "2021-02-03 00:00:00")
    sink(moved, 1)
    os.rename(os.path.join(current, "weeks", "version=1"), os.path.join(run_dir, "not-yet-written"))
    assert [r.booking_start_date_utc.month for r in sb.read_current(spark, current).collect()] == [1]
    sink(moved, 1)
    assert [r.booking_start_date_utc.month for r in sb.read_current(spark, current).collect()] == [2]
    assert [str(r[0]) for r in sb.read_rates(spark, current).collect()] == ["2021-02-07"]


@pytest.mark.parametrize("name, batch", [("weekly_wait_stream", "weekly_wait"), ("bookings_current_stream", "bookings_current")])
def test_streams_read_folder_uris_and_empty_tables(spark, data_dir, run_dir, name, batch):
    from panelscope import jobs, streaming_jobs
    from panelscope.sources.tables import SCHEMAS

    for table in ("schedule_views", "bookings"):
        read_table(spark, os.path.join(data_dir, "odd"), table).repartition(2).write.parquet(f"{run_dir}/full/{table}.parquet")
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{run_dir}/empty/{table}.parquet")
    for folder in ("full", "empty"):
        base = f"file://{run_dir}/{folder}"
        got, want = getattr(streaming_jobs, name)(spark, base), getattr(jobs, batch)(spark, base)
        assert got.dtypes == want.select(*got.columns).dtypes
        assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))
        assert got.isEmpty() == (folder == "empty")


def test_booking_moved_to_another_week_leaves_no_stale_row(spark, run_dir):
    import datetime as dt

    from tests.builders import table

    def version(start, status, updated):
        return {"booking_id": 1, "booking_start_date_utc": dt.datetime.fromisoformat(start), "status": status,
                "doctor_id": 1, "doctor_type": "Dentist", "booking_sequence_type": "initial", "subscriber_id": 1,
                "updated_at": dt.datetime.fromisoformat(updated)}

    current = os.path.join(run_dir, "current")
    sink = sb.current_bookings_sink(current)
    sink(table(spark, "bookings", [version("2021-01-05 09:00:00", "scheduled", "2021-01-01 00:00:00")]), 0)
    sink(table(spark, "bookings", [version("2021-02-02 09:00:00", "no-showed", "2021-02-03 00:00:00")]), 1)
    rows = sb.read_current(spark, current).collect()
    assert [(r.status, r.booking_start_date_utc.date()) for r in rows] == [("no-showed", dt.date(2021, 2, 2))]
    rates = sb.read_rates(spark, current).collect()
    assert [(r.reporting_week_ending, r.dentist_no_show_rate) for r in rates] == [(dt.date(2021, 2, 7), 1.0)]


def test_live_scorecard_equals_batch_after_restart(spark, data_dir, run_dir):
    from panelscope.streaming import scorecard as sc

    odd = os.path.join(data_dir, "odd")
    landing = os.path.join(run_dir, "landing")
    parts = {}
    for name in ("schedule_views", "bookings"):
        staged = os.path.join(run_dir, f"staged-{name}")
        os.makedirs(staged)
        parts[name] = _split(os.path.join(odd, f"{name}.parquet"), staged, 2)
        os.makedirs(os.path.join(landing, f"{name}.parquet"))
    batch = {n: read_table(spark, odd, n) for n in ("slot_capacity", "network_weekly", "subscribers_weekly")}
    root = os.path.join(run_dir, "live")

    def run():
        queries, refresh = sc.start_live_scorecard(
            spark,
            read_stream(spark, landing, "schedule_views"),
            read_stream(spark, landing, "bookings"),
            batch["slot_capacity"], batch["network_weekly"], batch["subscribers_weekly"],
            root, since="2020-06-01", available_now=True,
        )
        for q in queries:
            q.awaitTermination()
        refresh()

    for name in parts:
        _arrive(parts[name][:1], os.path.join(landing, f"{name}.parquet"))
    run()
    for name in parts:
        _arrive(parts[name][1:], os.path.join(landing, f"{name}.parquet"))
    run()
    got = sc.read_scorecard(spark, root)
    want = wo.report_weekly_ops(
        batch["slot_capacity"], read_table(spark, odd, "schedule_views"), read_table(spark, odd, "bookings"),
        batch["network_weekly"], batch["subscribers_weekly"], since="2020-06-01",
    )
    assert got.columns == want.columns
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), ordered=True)


def test_views_merged_again_after_a_stop_count_once(spark, data_dir, run_dir):
    views = read_table(spark, os.path.join(data_dir, "odd"), "schedule_views")
    wait = os.path.join(run_dir, "wait")
    sink = sv.wait_tables_sink(os.path.join(run_dir, "kept"), wait_path=wait)
    for batch_id in (0, 1, 1):
        sink(views.where(f"view_id % 2 = {batch_id} OR view_id % 3 = 0"), batch_id)
    got = read_latest(spark, wait, sv.WAIT_TABLE_COLUMNS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(wo.weekly_wait(views).select(*sv.WAIT_TABLE_COLUMNS)))


def test_log_keeps_few_folders_and_replays_batches(spark, run_dir):
    from panelscope.streaming.tables import append_log, read_log

    path, schema = os.path.join(run_dir, "log"), "id long, part int"
    rows = lambda n: spark.createDataFrame([(10 * n + i, i) for i in range(3) if n != 4], schema)
    for n in range(21):
        for _ in range(1 + (n % 7 == 0)):  # some batches run twice, as after a stop
            before = read_log(spark, path, schema, n)
            found = [] if before is None else sorted(r.id for r in before.collect())
            assert found == [10 * m + i for m in range(n) for i in range(3) if m != 4]
            append_log(rows(n), path, schema, "part", n)
        assert len(os.listdir(path)) <= 2 * (n + 1).bit_length()


def test_batch_reads_the_index_parts_of_its_bookings(spark, data_dir, run_dir):
    batch = wo.bookings_current(read_table(spark, os.path.join(data_dir, "odd"), "bookings"))
    current = os.path.join(run_dir, "current")
    sb.merge_batch(batch, current, 0)
    one = batch.orderBy("booking_id").limit(1).withColumn(sb.START_WEEK, sb.week_ending("booking_start_date_utc"))
    weeks = sb.earlier_weeks(one, current, 1)
    assert [r[0] for r in weeks.collect()] == [r[sb.START_WEEK] for r in one.collect()]
    plan = weeks._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(part" in plan or "PartitionFilters: [isnotnull(part" in plan
    assert "/rows" not in plan
