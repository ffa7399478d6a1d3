"""Table operators the reports are composed of, each a DataFrame-to-DataFrame step.

They carry no domain column names: the models pass the columns, conditions
and thresholds. NULLs follow SQL: conditions that are NULL select nothing,
NULL keys form their own groups, and joins on key names use plain equality,
so a NULL key never matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.functions.columns import (
    avg_when,
    count_when,
    nonzero_max,
    pick_family,
    ratio,
    share_or_null,
    share_or_zero,
    sum_when,
    week_ending,
)
from panelscope.functions.columns import display_name as _display_name
from panelscope.functions.columns import typed_key as _typed_key

# --- projections and filters -------------------------------------------------


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns; a mapping is {output name: input column}."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def switch_measures(df: DataFrame, condition: Column, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add each output as the first column where ``condition`` holds, else the second."""
    return df.withColumns({out: pick_family(condition, a, b) for out, (a, b) in pairs.items()})


def age_from_anchor(df: DataFrame, date: str, anchor: Column, name: str) -> DataFrame:
    """Add ``name``: days from ``date`` to ``anchor`` (negative for later dates)."""
    return df.withColumn(name, F.datediff(anchor, F.col(date)))


def trailing_window(df: DataFrame, age: str, max_age: int) -> DataFrame:
    """Rows whose age is at most ``max_age``; NULL ages drop, negative ages stay."""
    return df.where(F.col(age) <= max_age)


def since_date(df: DataFrame, date: str, cutoff: str | dt.date) -> DataFrame:
    """Rows dated on or after ``cutoff``."""
    return df.where(F.col(date) >= F.lit(cutoff).cast("date"))


def flag_segments(df: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per segment; segments may overlap."""
    return df.withColumns(dict(segments))


# --- joins ---------------------------------------------------------------------


def join_matched(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose composite key is on both sides."""
    return left.join(right, on=list(keys), how="inner")


def join_optional(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every left row, with the right side's columns where its key matches (one row per match)."""
    return left.join(right, on=list(keys), how="left")


def attach_totals(detail: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach coarser totals (one row per key) to detail rows; unmatched rows get NULLs."""
    return detail.join(totals, on=list(keys), how="left")


def active_roster(
    roster: DataFrame, optional: DataFrame, required: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roster rows with a required match, carrying an optional match's columns too."""
    return roster.join(required, on=list(keys), how="inner").join(optional, on=list(keys), how="left")


# --- aggregations -----------------------------------------------------------------


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str = "") -> DataFrame:
    """Grouped sums; a sum with no non-NULL input is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(f"{prefix}{m}") for m in measures])


def latest_period(df: DataFrame, date: str) -> DataFrame:
    """One row: the maximum of ``date`` over the whole table (NULL when empty)."""
    return df.agg(F.max(date).alias(date))


def sum_repeated_totals(
    df: DataFrame,
    grain: Sequence[str],
    keys: Sequence[str],
    repeated: Sequence[str],
    additive: Sequence[str],
) -> DataFrame:
    """Collapse totals repeated on every row of a ``grain`` group with ``max``, sum the rest, then sum to ``keys``.

    Equal totals in two grain groups both count: this is not a distinct sum.
    """
    fine = df.groupBy(*grain).agg(
        *[F.max(c).alias(c) for c in repeated], *[F.sum(c).alias(c) for c in additive]
    )
    return sum_by(fine, keys, [*repeated, *additive])


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def segment_sum(df: DataFrame, keys: Sequence[str], segments: Mapping[str, Column], value: str) -> DataFrame:
    """One sum of ``value`` per segment; an empty segment is NULL, not 0."""
    return df.groupBy(*keys).agg(*[sum_when(c, value).alias(n) for n, c in segments.items()])


def segment_avg(df: DataFrame, keys: Sequence[str], segments: Mapping[str, Column], value: str) -> DataFrame:
    """One row-weighted mean of the non-NULL ``value`` per segment."""
    return df.groupBy(*keys).agg(*[avg_when(c, value).alias(n) for n, c in segments.items()])


def count_breaches(
    df: DataFrame, keys: Sequence[str], entity: str, metrics: Mapping[str, str], threshold: float
) -> DataFrame:
    """Per group and metric, the non-NULL entities whose metric is strictly above ``threshold``; 0 if none."""
    return df.groupBy(*keys).agg(
        *[count_when(F.col(m) > F.lit(float(threshold)), entity).alias(n) for n, m in metrics.items()]
    )


def nonzero_max_per_head(
    df: DataFrame, keys: Sequence[str], total: str, heads: str, segment: Column, name: str
) -> DataFrame:
    """Largest non-zero ``total`` over all rows of the group over one segment's head count.

    NULL when every total is 0 or the head count is NULL or 0.
    """
    return df.groupBy(*keys).agg(ratio(nonzero_max(total), sum_when(segment, heads)).alias(name))


def ratio_of_sums(
    df: DataFrame, keys: Sequence[str], segments: Mapping[str, Column], num: str, den: str
) -> DataFrame:
    """Per segment, sum of ``num`` over sum of ``den`` (not a mean of ratios); NULL for a zero divisor."""
    return df.groupBy(*keys).agg(
        *[ratio(sum_when(c, num), sum_when(c, den)).alias(n) for n, c in segments.items()]
    )


def event_rate(
    df: DataFrame, keys: Sequence[str], rates: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Per rate, rows meeting the event over rows meeting the population.

    0 with no events, NULL with no population; the two conditions are given
    separately, so the population need not contain the event's condition.
    """
    return df.groupBy(*keys).agg(
        *[ratio(count_when(ev), count_when(pop)).alias(n) for n, (ev, pop) in rates.items()]
    )


def net_of_sums(
    df: DataFrame, keys: Sequence[str], nets: Mapping[str, Sequence[tuple[int, Column, str]]]
) -> DataFrame:
    """Per output, conditional sums added (sign 1) or subtracted (sign -1).

    Each term is a sign, the condition its rows meet and the column summed.
    Terms are combined after summing, so a NULL on one row does not erase the
    others; the output is NULL if any sum is.
    """
    total = lambda terms: reduce(add, [F.lit(sign) * sum_when(c, column) for sign, c, column in terms])
    return df.groupBy(*keys).agg(*[total(terms).alias(n) for n, terms in nets.items()])


# --- dates and arithmetic ---------------------------------------------------------


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to dates, keeping their names (timestamps keep their wall-clock date)."""
    return df.withColumns({c: F.col(c).cast("date") for c in columns})


def bucket_week_ending(df: DataFrame, time: str, name: str) -> DataFrame:
    """Add ``name``: the Sunday ending the Monday-to-Sunday week of ``time``."""
    return df.withColumn(name, week_ending(time))


def shift_period(df: DataFrame, date: str, name: str, days: int = 6) -> DataFrame:
    """Add ``name`` = ``date`` + ``days`` (re-keys week starts to week ends, without truncating)."""
    return df.withColumn(name, F.date_add(F.col(date), days))


def zero_fill(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace missing measures with 0, keeping their types."""
    return df.withColumns({m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)) for m in measures})


def with_share_or_zero(df: DataFrame, name: str, part: str, whole: str) -> DataFrame:
    """Add ``part / whole``, 0.0 when either is NULL or the whole is 0."""
    return df.withColumn(name, share_or_zero(part, whole))


def with_share_or_null(df: DataFrame, name: str, part: str, whole: str) -> DataFrame:
    """Add ``part / whole`` with a NULL part read as 0; NULL when the whole is NULL or 0."""
    return df.withColumn(name, share_or_null(part, whole))


def slots_to_hours(df: DataFrame, columns: Sequence[str], per_hour: int = 4) -> DataFrame:
    """Convert slot counts to hours in double precision (nothing is truncated)."""
    return df.withColumns({c: F.col(c) / F.lit(float(per_hour)) for c in columns})


def display_name(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Add ``name``: both names without edge spaces, joined by one space; NULL if either is NULL."""
    return df.withColumn(name, _display_name(first, last))


def typed_key(df: DataFrame, type_col: str, id_col: str, name: str, tags: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``name``: the id wrapped in its type's letter (``p7p``); NULL for other types."""
    return df.withColumn(name, _typed_key(type_col, id_col, dict(tags) if tags else None))
