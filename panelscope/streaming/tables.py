"""Tables kept by the streaming jobs, and how to read them back.

A small table is written whole by every micro-batch, as one file in a folder of
its own named for the batch. Nothing is replaced in place: a reader sees the
newest complete version, and a batch that is run again after a stop rewrites
its own version only.

A large table that only grows is kept as a log. Its folders are merged as the
digits of a binary counter are carried: after n batches some log2(n) folders hold
all rows, and a row has been rewritten as often at most. Their names follow from
the batch's number, so no batch lists what earlier ones wrote.

What a later version or folder replaces is removed once no replay can need it,
but only if this process wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.sources.sinks import clustered

VERSION, NODE = "version", "node"
#: Versions of a small table that stay for readers that are at work.
KEPT_VERSIONS = 10
#: Folders that this process wrote, by table.
_written: dict[str, set[int]] = {}


def _remove(spark: SparkSession, path: str, folder: str, numbers: set[int]) -> None:
    """Remove those folders ``folder=number`` below ``path`` that this process wrote."""
    made = _written.get(path, set())
    for number in sorted(numbers & made):
        old = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}={number}")
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        made.discard(number)


def read_kept(spark: SparkSession, path: str, columns: Sequence[str], date_cols: Sequence[str] = ()) -> DataFrame | None:
    """Read a stored table in ``columns`` order; None if absent."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df.select(*[F.col(c).cast("date").alias(c) if c in date_cols else F.col(c) for c in columns])


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write the small table ``df`` as ``version`` of the table at ``path``."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")
    made = _written.setdefault(path, set())
    made.add(version)
    _remove(df.sparkSession, path, VERSION, {v for v in made if v <= version - KEPT_VERSIONS})


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The newest version of the table at ``path``, or the newest ``before`` another; -1 if it has none."""
    kept = read_kept(spark, path, [VERSION])
    if kept is not None and before is not None:
        kept = kept.where(F.col(VERSION) < before)
    newest = None if kept is None else kept.agg(F.max(VERSION)).first()[0]
    return -1 if newest is None else int(newest)


def read_latest(spark: SparkSession, path: str, columns: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The version that :func:`latest_version` finds, in ``columns`` order; None if there is none."""
    newest = latest_version(spark, path, before)
    if newest < 0:
        return None
    return spark.read.parquet(f"{path}/{VERSION}={newest}").select(*columns)


def _nodes(batch_id: int, after: int = 0) -> list[int]:
    """The folders with the rows of all batches before ``batch_id``; those up to ``after`` are left out."""
    found = []
    while batch_id > after:
        found.append(batch_id)
        batch_id &= batch_id - 1
    return found


def _read_nodes(spark: SparkSession, path: str, schema: str, nodes: list[int]) -> DataFrame:
    rows = spark.read.schema(f"{schema}, {NODE} long").option("basePath", path)
    return rows.parquet(*[f"{path}/{NODE}={n}" for n in nodes]).drop(NODE)


def read_log(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """The rows that batches before ``batch_id`` added to the log at ``path``; None for the first batch."""
    nodes = _nodes(batch_id)
    return _read_nodes(spark, path, schema, nodes) if nodes else None


def append_log(rows: DataFrame, path: str, schema: str, partition: str, batch_id: int) -> None:
    """Add ``rows`` to the log at ``path`` as batch ``batch_id``, partitioned by ``partition``.

    Every batch from 0 on must be added, if only with no rows.
    """
    spark, node = rows.sparkSession, batch_id + 1
    merged = _nodes(batch_id, after=node & (node - 1))
    if merged:
        rows = rows.unionByName(_read_nodes(spark, path, schema, merged)).distinct()
    clustered(rows, [partition]).write.mode("overwrite").partitionBy(partition).parquet(f"{path}/{NODE}={node}")
    made = _written.setdefault(path, set())
    made.add(node)
    # A replay of this batch still reads what it merged; what the batch before it merged is no longer read.
    _remove(spark, path, NODE, {n for n in made if n < node} - set(_nodes(batch_id)))
