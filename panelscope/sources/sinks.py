"""Table writers: snapshot replacement, keyed partition merges and idempotent appends.

Tables are plain Parquet datasets addressed by path. The writers are shaped so
that rerunning a stopped job converges on the same table:

* :func:`write_snapshot` replaces the whole table;
* :func:`merge_partitions` replaces only the partitions present in the new
  rows (dynamic partition overwrite), which is an upsert for tables keyed by
  their partition column;
* :func:`append_new_keys` appends only rows whose key is not stored yet,
  looking only in the partitions the new rows touch.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) only have the setting.
        return None


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``; a rerun writes the same table."""
    df.write.mode("overwrite").parquet(path)


def clustered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows by the table's partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds (tasks
    x values small files). Ranges of partition values give each task a few
    values instead; a row hash as the second range key still splits a value
    holding many rows over several tasks, and being deterministic it routes
    rows the same way when a task is retried.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *partition_cols, F.xxhash64(*df.columns))


def merge_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, keeping the others."""
    (
        clustered(df, partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def in_partitions(stored: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """The rows of ``stored`` in the partitions ``values`` of ``column``, named in the scan's filter; None is NULL."""
    named = F.col(column).isin([v for v in values if v is not None])
    return stored.where(named | F.col(column).isNull() if None in values else named)


def append_new_keys(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    partition: str,
) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet stored at ``path``.

    ``df`` must hold one row per key, and a key must always land in the same
    ``partition``, a column of few values such as a week. Only the keys stored
    in the partitions that the new rows touch are read.
    """
    existing = _read_existing(df.sparkSession, path)
    rows = df
    if existing is not None:
        df = checkpointed(df)
        touched = [row[0] for row in df.select(partition).distinct().collect()]
        rows = df.join(in_partitions(existing, partition, touched).select(*key), on=list(key), how="left_anti")
    clustered(rows, [partition]).write.mode("append").partitionBy(partition).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and kept tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared folder set by the cluster. Only when the
    session names none (a local run) is a local scratch folder created and
    registered as the checkpoint directory. A cluster session without the
    setting is an error, since its executors couldn't share such a folder.
    """
    configured = checkpoint_dir(spark)
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="panelscope-")
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", local)
    return local


def merge_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert ``df`` into the small table at ``path`` by ``keys``, rewriting it whole.

    For summary tables (one row per week, say) whose size is bounded by the
    calendar rather than the data: stored rows whose key is absent from ``df``
    are kept, the others replaced. The merged rows are checkpointed before the
    table is overwritten, since they are read from it.
    """
    existing = _read_existing(df.sparkSession, path)
    merged = df
    if existing is not None:
        kept = existing.select(*df.columns).join(df.select(*keys), on=list(keys), how="left_anti")
        merged = kept.unionByName(df)
    work_dir(df.sparkSession)
    merged.checkpoint(eager=True).coalesce(1).write.mode("overwrite").parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, cutting lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
