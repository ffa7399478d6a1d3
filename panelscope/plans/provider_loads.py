"""Weekly loads of ``provider_weekly``, merged into one row per week, provider and city.

A load restates figures of keys that earlier loads delivered. The kept table
holds each key's line from the newest load that has it, and of several lines in
one load the one with the greatest ``line_id``. Both numbers are stored with
the row, so loads may be applied in any order and any number of times. NULL is
a key value like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.plans.market_share import CITY, DOC_ID, DTYPE, WEEK
from panelscope.sources.sinks import checkpointed, in_partitions, merge_partitions
from panelscope.streaming.tables import read_kept

LOAD_KEY = [WEEK, DOC_ID, DTYPE, CITY]
LOAD, LINE = "load_number", "line_id"


def provider_weekly_upsert(lines: DataFrame, within: list[str] | None = None) -> DataFrame:
    """The newest line of every key; with ``within``, of every key and value of those columns."""
    keys = [*LOAD_KEY, *(within or [])]
    others = [c for c in lines.columns if c not in (*keys, LOAD, LINE)]
    order = [c for c in (LOAD, LINE) if c not in keys]
    picked = lines.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in lines.columns])


def merge_load(spark: SparkSession, load: DataFrame, path: str) -> None:
    """Merge a load into the kept table at ``path``, partitioned by week.

    Only the weeks that the load has are read and rewritten. There is one per
    calendar week at most, so they are named in the scan's filter.
    """
    weeks = [row[0] for row in load.select(WEEK).distinct().collect()]
    stored = read_kept(spark, path, load.columns, [WEEK])
    rows = load if stored is None else in_partitions(stored, WEEK, weeks).unionByName(load)
    merge_partitions(checkpointed(provider_weekly_upsert(rows)), path, [WEEK])


def provider_weekly_load_history(lines: DataFrame) -> DataFrame:
    """Each figure that a load restated, with its value in the newest earlier load that has the key."""
    measures = [c for c in lines.columns if c.startswith("net_")]
    per_load = provider_weekly_upsert(lines, within=[LOAD])
    earlier = Window.partitionBy(*LOAD_KEY).orderBy(LOAD)
    figures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lag(m).over(earlier).alias("old_value"), F.col(m).alias("new_value"))
        for m in measures
    ])
    steps = per_load.select(LOAD, F.lag(LOAD).over(earlier).alias("previous_load_number"), *LOAD_KEY, figures.alias("_figures"))
    changed = F.filter("_figures", lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (
        steps.where("previous_load_number IS NOT NULL")
        .select(LOAD, "previous_load_number", *LOAD_KEY, F.explode(changed).alias("_figure"))
        .select(LOAD, "previous_load_number", *LOAD_KEY, "_figure.*")
    )
