"""Releases: several tables that readers see change together.

Every release has a folder of its own, and a small versioned table names the
current one. It gets its new version only after all tables are complete, so a
reader finds either all new tables or all former ones, and a run that fails
leaves the former release in place. Former releases are kept for readers that
are at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelscope.streaming.tables import latest_version, read_latest, write_version

CURRENT = "current"


def new_release() -> str:
    """The name of a new release, which is also its folder's."""
    return f"release-{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, release: str) -> None:
    """Make ``release``, whose tables are complete, the current one below ``root``."""
    current = f"{root}/{CURRENT}"
    write_version(spark.createDataFrame([(release,)], "release string"), current, latest_version(spark, current) + 1)


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the current release; None before the first one.

    Readers of several tables look it up once and read all of them from there.
    """
    found = read_latest(spark, f"{root}/{CURRENT}", ["release"])
    return None if found is None else f"{root}/{found.first()[0]}"


def read_released(spark: SparkSession, release: str, name: str) -> DataFrame:
    """Table ``name`` of the release in the folder ``release``."""
    return spark.read.parquet(f"{release}/{name}")
