"""Column builders used by the reports. All are built-in Spark expressions."""

from panelscope.functions.columns import (
    avg_when,
    count_when,
    display_name,
    max_when,
    nonzero_max,
    pick_family,
    ratio,
    share_or_null,
    share_or_zero,
    sum_when,
    typed_key,
    week_bucket,
    week_ending,
)

__all__ = [
    "avg_when",
    "count_when",
    "display_name",
    "max_when",
    "nonzero_max",
    "pick_family",
    "ratio",
    "share_or_null",
    "share_or_zero",
    "sum_when",
    "typed_key",
    "week_bucket",
    "week_ending",
]
