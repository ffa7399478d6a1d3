"""Dashboard releases change all reports or none; shareable copies hide names and keep figures."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from panelscope import jobs
from panelscope.plans import aliases, dashboards
from panelscope.sources import releases
from panelscope.sources.tables import SCHEMAS, read_table, table_path
from tests.compare import assert_same_rows, rows_of_spark

MOVED = [*aliases.TEXTS, *aliases.IDS]


def test_a_failed_release_leaves_the_former_one(spark, data_dir, monkeypatch):
    base, root = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="release-")
    assert releases.current_release(spark, root) is None
    jobs.write_dashboard_release(spark, base, root)
    former = releases.current_release(spark, root)
    rows = rows_of_spark(releases.read_released(spark, former, "report_city_share"))

    with monkeypatch.context() as broken:
        broken.setattr(dashboards.wo, "report_weekly_ops", lambda *_: spark.range(1).select(F.raise_error(F.lit("stop"))))
        with pytest.raises(Exception, match="stop"):
            jobs.write_dashboard_release(spark, base, root)
    assert releases.current_release(spark, root) == former

    jobs.write_dashboard_release(spark, base, root)
    newer = releases.current_release(spark, root)
    assert newer != former
    assert rows and rows_of_spark(releases.read_released(spark, former, "report_city_share")) == rows
    assert_same_rows(rows_of_spark(releases.read_released(spark, newer, "report_city_share")), rows)


def test_release_of_empty_tables(spark):
    base = tempfile.mkdtemp(prefix="empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(base, name))
    got = jobs.dashboard_release(spark, base).orderBy("report_name").collect()
    assert [tuple(r) for r in got] == [(name, 0, None, None) for name in sorted(dashboards.CONTROLS)]


@pytest.fixture(scope="module")
def copied(spark, data_dir):
    out = tempfile.mkdtemp(prefix="shareable-")
    jobs.write_shareable_copy(spark, os.path.join(data_dir, "odd"), f"{out}/copy", f"{out}/secret")
    return out


def test_aliases_match_values_one_to_one_in_all_tables(spark, data_dir, copied):
    """Copies keep the order of small single files, so original and copy pair up row by row."""
    pairs = {column: {} for column in MOVED}
    for name, schema in SCHEMAS.items():
        old = read_table(spark, os.path.join(data_dir, "odd"), name).collect()
        new = read_table(spark, f"{copied}/copy", name).collect()
        assert len(old) == len(new)
        for before, after in zip(old, new):
            for column in schema.fieldNames():
                if column in pairs:
                    assert pairs[column].setdefault(before[column], after[column]) == after[column]
                elif column == aliases.USER_ID and before[column] is not None:
                    assert after[column] == f"{before[column][0]}{after['doctor_id']}{before[column][-1]}"
                else:
                    assert str(before[column]) == str(after[column])  # as text, since NaN differs from itself
    for found in pairs.values():
        assert found.pop(None, None) is None
        assert found and len(set(found.values())) == len(found)
        assert all(before != after for before, after in found.items())


def test_market_totals_have_the_same_figures_over_the_copy(spark, data_dir, copied):
    totals = [jobs.market_weekly_totals(spark, base).drop("reporting_city")
              for base in (os.path.join(data_dir, "odd"), f"{copied}/copy")]
    assert_same_rows(*[rows_of_spark(t) for t in totals])


def test_aliases_follow_the_secret(spark, copied):
    ids = [0, 1, -1, 2**31, 2**32, 2**63 - 1, -(2**63), None]
    table = spark.createDataFrame([(i, "Ann") for i in ids], "doctor_id long, first_name string")
    first, again, other = (
        [tuple(r) for r in aliases.with_aliases(table, aliases.alias_secret(spark, f"{copied}/{place}")).collect()]
        for place in ("secret", "secret", "other-secret"))
    assert first == again
    assert len({r[0] for r in first}) == len(ids)
    assert all(a is None or (a < 0) == (i < 0) for i, (a, _) in zip(ids, first))
    assert all(a != b or a is None for row, changed in zip(first, other) for a, b in zip(row, changed))


def test_id_aliases_come_from_six_hashed_rounds(spark, copied):
    """A kept secret gives the same aliases in later copies, so the way from id to alias is fixed."""
    ids = [0, 1, -1, 2**31, 2**32, 4100701295, 2**63 - 1, -(2**63)]
    secret = aliases.alias_secret(spark, f"{copied}/secret")
    got = aliases.with_aliases(spark.createDataFrame([(i, i) for i in ids], "old long, view_id long"), secret).collect()

    def alias(value):
        left, right = (value >> 32) & (2**31 - 1), value & (2**32 - 1)
        for i in range(6):
            digest = hashlib.sha256(f"{secret.first()[0]}:view_id:{i}:{right}".encode()).digest()
            left, right = right, left ^ int.from_bytes(digest[:4]) & (2**32 - 1 if i % 2 else 2**31 - 1)
        return (left << 32 | right) - (2**63 if value < 0 else 0)

    assert {r["old"]: r["view_id"] for r in got} == {i: alias(i) for i in ids}


def test_spark_compiles_the_steps_that_compute_ids(spark, copied, capsys):
    """Interpreted steps take nearly twice the time, and most of a copy's time goes to ids."""
    table = spark.range(3).selectExpr("id AS view_id", "id AS subscriber_id")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans mark compiled steps only once they ran
    try:
        aliases.with_aliases(table, aliases.alias_secret(spark, f"{copied}/secret")).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    steps = re.findall(r"^[ :+-]*(\*\(\d+\) )?Project", capsys.readouterr().out, re.MULTILINE)
    assert steps and all(steps)


def test_looked_up_aliases_equal_computed_ones(spark, copied):
    """Listed twice, listed once, not listed and without an id."""
    secret = aliases.alias_secret(spark, f"{copied}/secret")
    listed = aliases.provider_aliases(spark.createDataFrame([(1,), (1,), (2,), (None,)], "doctor_id long"), secret)
    table = spark.createDataFrame(
        [(i, f"D{i}T", i) for i in (1, 2, 2, 3, None)], "doctor_id long, doctor_user_id string, subscriber_id long")
    assert_same_rows(*[rows_of_spark(aliases.with_aliases(table, secret, known)) for known in (None, listed)])
    marked = listed.withColumn("_known_alias", F.lit(7))
    found = [r["doctor_id"] for r in aliases.with_aliases(table, secret, marked).collect()]
    assert found.count(7) == 3 and found.count(None) == 1


def test_the_secret_stays_outside_copy_and_plan(spark, copied, capsys):
    secret = aliases.alias_secret(spark, f"{copied}/secret")
    table = spark.createDataFrame([(1, "Ann")], "doctor_id long, first_name string")
    aliases.with_aliases(table, secret).explain("extended")
    assert secret.first()[0] not in capsys.readouterr().out
    with pytest.raises(ValueError):
        jobs.write_shareable_copy(spark, "tables", f"{copied}/copy", f"{copied}/copy/secret")
