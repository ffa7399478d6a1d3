"""Generic table steps: cumulative counts, numbering, latest versions, spines.

These are written for skewed data: a single key (a NULL partition, one large
provider) may hold a large share of all rows, so nothing here sends a whole
group to one task unless the group is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions.columns import week_bucket
from panelscope.sources.sinks import checkpointed


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def running_count(df: DataFrame, partition: Sequence[str], order: str, name: str) -> DataFrame:
    """Add ``name``: rows of the same ``partition`` whose ``order`` value is <= this one.

    Ascending, NULLs last, and equal values share one count (a RANGE frame).
    NULL partition values form a group. Instead of sorting each partition's
    rows, the rows are first counted per (partition, order) value, so the
    window runs over one row per distinct value; a hot partition then costs
    one row per distinct ``order`` value, not one per input row. The counts are
    joined back with null-safe equality.
    """
    keys = [*partition, order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    w = (
        Window.partitionBy(*partition)
        .orderBy(F.col(order).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = counts.select(*keys, F.sum("_rows").over(w).alias(name))
    left, right = df.alias("_l"), counts.alias("_r")
    joined = left.join(right, _null_safe_on(left, right, keys), "left")
    return joined.select(*[left[c] for c in df.columns], right[name])


def number_rows(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add ``name`` = 1..n within each ``partition``, ordered ascending, NULLs last.

    Every row stays; NULL partition values are numbered together. A plain
    window would send each group to one task, so a group holding a large share
    of the rows would stall the job. Instead the rows are range-partitioned
    on (partition, order) and checkpointed, which spreads a large group over
    several physical partitions in order; rows are numbered within their
    physical partition, and each group's count of rows in earlier physical
    partitions (a table of one row per partition and group) is added. Rows
    equal in every order column get consecutive numbers in some order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition, *order]
    ranged = checkpointed(
        df.repartitionByRange(parts, *[F.col(c).asc_nulls_last() for c in keys])
        .withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *partition).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_part", *partition).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*partition).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *partition, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    left, right = numbered.alias("_l"), offsets.alias("_r")
    joined = left.join(right, _null_safe_on(left, right, ["_part", *partition]), "inner")
    return joined.select(
        *[left[c] for c in df.columns], (left["_local"] + right["_offset"]).cast("long").alias(name)
    )


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows tying on (key, version) must be identical copies; one of them is kept.
    A single ``max_by`` aggregation with map-side partial aggregation, so a
    key repeated many times is combined before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def align_on_spine(spine: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join each summary to the spine's periods; absent periods give NULLs.

    Periods missing from the spine are dropped and gaps are not filled.
    """
    out = spine
    for t in tables:
        out = out.join(t, on=key, how="left")
    return out


def newest_first(df: DataFrame, date: str) -> DataFrame:
    """Total order by ``date`` descending (NULLs last)."""
    return df.orderBy(F.col(date).desc_nulls_last())


def attach_anchors(
    rows: DataFrame,
    date: str,
    anchors: DataFrame,
    anchor: str,
    max_days: int,
) -> DataFrame:
    """Pair each row with every anchor date that is 0..``max_days`` days after its date.

    A range join written as an equi-join: both sides are keyed by 7-day block
    number, each row is repeated for the blocks its range can reach
    (``ceil(max_days / 7) + 1``: five for 28 days), and the exact bound is
    checked after the join. ``anchors`` holds one row per anchor date and no
    other columns: one per calendar day at most, so every task can hold it and
    the repeated rows are never shuffled.
    """
    span = -(-max_days // 7)
    keyed_rows = rows.withColumn(
        "_block", F.explode(F.sequence(week_bucket(date), week_bucket(date) + F.lit(span)))
    )
    keyed_anchors = anchors.select(F.col(anchor), week_bucket(anchor).alias("_block"))
    paired = keyed_rows.join(F.broadcast(keyed_anchors), on="_block", how="inner").drop("_block")
    days = F.datediff(F.col(anchor), F.col(date))
    return paired.where((days >= 0) & (days <= max_days))
