"""Typed table readers and writers."""

from panelscope.sources.tables import SCHEMAS, read_table, table_path
from panelscope.sources.sinks import (
    append_new_keys,
    checkpoint_dir,
    merge_partitions,
    merge_rows,
    write_snapshot,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "append_new_keys",
    "checkpoint_dir",
    "merge_partitions",
    "merge_rows",
    "write_snapshot",
]
