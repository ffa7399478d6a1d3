"""Reusable DataFrame-to-DataFrame steps with no domain column names."""

from panelscope.operators import relational
from panelscope.operators.tables import (
    align_on_spine,
    attach_anchors,
    latest_per_key,
    newest_first,
    number_rows,
    running_count,
)

__all__ = [
    "relational",
    "align_on_spine",
    "attach_anchors",
    "latest_per_key",
    "newest_first",
    "number_rows",
    "running_count",
]
