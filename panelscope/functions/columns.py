"""Column builders shared by the market-share and weekly operations jobs.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so it stays inside whole-stage code generation and many metrics can share a
single ``agg`` call. NULL handling follows SQL three-valued logic: a condition
that is NULL selects nothing in the conditional aggregates and takes the
``otherwise`` branch in :func:`pick_family`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending(time: ColumnOrName) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``time``'s date.

    Timestamps are cast straight to a date (wall-clock, no zone shift), then
    truncated to the week's Monday and moved six days on.
    """
    return F.date_add(F.trunc(_col(time).cast("date"), "week"), 6)


def week_bucket(day: ColumnOrName) -> Column:
    """Number of the 7-day block since 1970-01-01 holding ``day`` (floor division)."""
    return F.floor(F.unix_date(_col(day).cast("date")) / F.lit(7)).cast("long")


def pick_family(condition: Column, first: ColumnOrName, second: ColumnOrName) -> Column:
    """``first`` where ``condition`` is true; ``second`` where it is false or NULL."""
    return F.when(condition, _col(first)).otherwise(_col(second))


def sum_when(condition: Column, value: ColumnOrName) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULL when none has a value."""
    return F.sum(F.when(condition, _col(value)))


def max_when(condition: Column, value: ColumnOrName) -> Column:
    """Maximum of ``value`` over rows meeting ``condition``; NULL when none."""
    return F.max(F.when(condition, _col(value)))


def avg_when(condition: Column, value: ColumnOrName) -> Column:
    """Row-weighted mean of the non-NULL ``value`` over rows meeting ``condition``."""
    return F.avg(F.when(condition, _col(value)))


def count_when(condition: Column, value: ColumnOrName | None = None) -> Column:
    """Number of rows meeting ``condition`` (with a non-NULL ``value`` if given)."""
    return F.count(F.when(condition, F.lit(1) if value is None else _col(value)))


def nonzero_max(value: ColumnOrName) -> Column:
    """Largest value that is not 0 (negative values included); NULL if all are 0."""
    v = _col(value)
    return F.max(F.when(v != 0, v))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Double-precision quotient; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def share_or_zero(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole``, or 0.0 when either is NULL or ``whole`` is 0."""
    return F.coalesce(ratio(part, whole), F.lit(0.0))


def share_or_null(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` with a NULL part read as 0; NULL when ``whole`` is NULL or 0."""
    return ratio(F.coalesce(_col(part), F.lit(0)), whole)


def display_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name without edge spaces, joined by one space.

    Only U+0020 is stripped (tabs and no-break spaces stay). NULL if either
    part is NULL: ``concat`` propagates NULL, unlike ``concat_ws``.
    """
    return F.concat(F.trim(_col(first), F.lit(" ")), F.lit(" "), F.trim(_col(last), F.lit(" ")))


# Letter that wraps a provider id in its typed user key, per exact doctor type.
USER_KEY_TAGS: dict[str, str] = {"Pediatricians": "p", "Dentist": "d"}


def typed_key(doctor_type: ColumnOrName, doctor_id: ColumnOrName, tags: dict[str, str] | None = None) -> Column:
    """Typed user key such as ``p123p``; NULL for a type without a tag or a NULL type."""
    tags = USER_KEY_TAGS if tags is None else tags
    t, i = _col(doctor_type), _col(doctor_id).cast("string")
    out = None
    for type_name, tag in tags.items():
        value = F.concat(F.lit(tag), i, F.lit(tag))
        out = F.when(t == type_name, value) if out is None else out.when(t == type_name, value)
    return out if out is not None else F.lit(None).cast("string")
