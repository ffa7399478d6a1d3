"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both long).

    ``component`` is the smallest node reachable. In each pass, every node's
    larger neighbours are linked to its smallest neighbour, then its smaller
    ones are. Both steps take one grouped minimum and one join, never a
    node's neighbour list, and links never grow in number. The passes needed
    grow with the logarithm of the longest chain. Each pass is checkpointed.
    """
    edges = checkpointed(_ordered(links.select("a", "b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least("node", F.min("low")).alias("least"))
        # Edges seen from their smaller end: the larger end moves to that end's least neighbour.
        stars = edges.join(least, F.col("low") == F.col("node")).select(
            F.col("high").alias("a"), F.col("least").alias("b"))
        stars = _ordered(stars)
        roots = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = stars.join(roots, F.col("high") == F.col("node"))
        edges = checkpointed(_ordered(
            moved.select(F.col("low").alias("a"), F.col("least").alias("b"))
            .unionByName(moved.select(F.col("high").alias("a"), F.col("least").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links as ``high, low``, without links of a node to itself."""
    return links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
