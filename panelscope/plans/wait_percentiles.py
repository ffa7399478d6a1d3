"""Percentiles of the hours to the next free slot, from summaries that can be merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.functions import week_ending
from panelscope.plans.weekly_ops import VIEW_TIME, WAIT_HOURS, WEEK

#: Size of the sketches: ranks are off by half a percent at most, nearly always.
SKETCH_SIZE = 1000
PERCENTILES = {"median_hours": 0.5, "p90_hours": 0.9}


def wait_summaries(views: DataFrame) -> DataFrame:
    """A sketch of the hours to the next free slot per week and booking state, each view counted once."""
    seen = views.select("view_id", VIEW_TIME, "booking_state", WAIT_HOURS).distinct().where(F.col(WAIT_HOURS).isNotNull())
    return seen.groupBy(week_ending(VIEW_TIME).alias(WEEK), "booking_state").agg(
        F.kll_sketch_agg_double(WAIT_HOURS, F.lit(SKETCH_SIZE)).alias("waits"))


def wait_percentiles(summaries: DataFrame, keys: Sequence[str] = (WEEK, "booking_state")) -> DataFrame:
    """Views, median and 90th percentile per ``keys``; fewer keys merge the summaries of longer spans or several states."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_double("waits").alias("waits"))
    return merged.select(*keys, F.kll_sketch_get_n_double("waits").alias("view_count"), *(
        F.kll_sketch_get_quantile_double("waits", F.lit(share)).alias(name) for name, share in PERCENTILES.items()))
