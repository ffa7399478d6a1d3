"""Exact search for the vectors with the highest inner products, by KD-trees.

Vectors are split into shards, each stored as a tree: the widest dimension is
halved at its median until leaves are small, and every node keeps the tight
bounding box of its vectors. A query visits nodes best first, by the highest
inner product that their box allows, and stops once no box can reach its k-th
score so far. That score is carried along from shard to shard of a task.

Queries are taken in blocks of bounded size. A task reads its shards once per
block and hands on k rows for each query at most.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed

#: Vectors in a shard, on average, and in a leaf of its tree, at most.
SHARD_ROWS, LEAF_ROWS = 8_192, 256
#: Queries searched together; they are sent to every task.
BLOCK_QUERIES = 10_000


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``points`` in the tree, and the lowest and highest corner of each node's box.

    Nodes are numbered from the root, 1; those of node i are 2i and 2i + 1.
    A node's vectors lie next to each other, so its place follows from halving.
    """
    depth = max(0, math.ceil(math.log2(max(1, len(points)) / LEAF_ROWS)))
    order = np.arange(len(points))
    low = np.zeros((2 << depth, points.shape[1]), np.int64)
    high = low.copy()
    for node, a, b in _nodes(len(points), depth):
        part = points[order[a:b]]
        low[node], high[node] = (part.min(0), part.max(0)) if b > a else (0, 0)
        if node < 1 << depth:
            axis = int(np.argmax(high[node] - low[node]))
            order[a:b] = order[a:b][np.argpartition(part[:, axis], (b - a) // 2)] if b > a else order[a:b]
    return order, low, high


def _nodes(n: int, depth: int) -> Iterator[tuple[int, int, int]]:
    """Each node with the span of its vectors, parents first."""
    spans = {1: (0, n)}
    for node in range(1, 2 << depth):
        a, b = spans[node]
        yield node, a, b
        middle = a + (b - a) // 2
        spans[2 * node], spans[2 * node + 1] = (a, middle), (middle, b)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integers, by way of doubles where they are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * b.shape[0]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**53 else a @ b


def search_tree(ids: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray,
                query_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``k`` best of ``best`` and this tree as (score, -id); a heap, the worst first."""
    depth = len(low).bit_length() - 2
    spans = {node: (a, b) for node, a, b in _nodes(len(ids), depth)}
    bound = np.maximum(low * query, high * query).sum(1)
    waiting = [(-int(bound[1]), 1)]
    while waiting:
        most, node = heapq.heappop(waiting)
        # A tie may still win by its smaller id.
        if len(best) == k and -most < best[0][0]:
            break
        if node < 1 << depth:
            for child in (2 * node, 2 * node + 1):
                heapq.heappush(waiting, (-int(bound[child]), child))
            continue
        a, b = spans[node]
        scores = _product(points[a:b], query)
        good = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(b - a)
        for i in good[np.lexsort((ids[a:b][good], -scores[good]))][: k + 1].tolist():
            found = (int(scores[i]), -int(ids[a + i]))
            if -found[1] == query_id:
                continue
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return best


def scaled(vector: Column, scale: float = 1024.0) -> Column:
    """Each component times ``scale``, rounded down to a long; NULL if any isn't a finite number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _trees(vectors: DataFrame) -> DataFrame:
    """One row per shard: ``width, ids, points, low, high``."""
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = np.stack(rows["vector"].to_list()).astype(np.int64)
        order, low, high = build_tree(points)
        ids = rows["vec_id"].to_numpy(np.int64)[order]
        return pd.DataFrame([[points.shape[1], *(x.tobytes() for x in (ids, points[order], low, high))]],
                            columns=["width", "ids", "points", "low", "high"])

    return checkpointed(
        vectors.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
        .applyInPandas(build, "width int, ids binary, points binary, low binary, high binary"))


def _search(trees: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows that each task found for each of a block of ``queries``."""
    asked = [(int(q), np.array(v, np.int64)) for q, v in zip(queries["vec_id"], queries["vector"])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for tree in batch.itertuples():
                ids = np.frombuffer(tree.ids, np.int64)
                points, low, high = (np.frombuffer(x, np.int64).reshape(-1, tree.width) if tree.width else
                                     np.zeros((max(2, len(ids)), 0), np.int64)
                                     for x in (tree.points, tree.low, tree.high))
                for found, (query_id, query) in zip(best, asked):
                    if len(query) == tree.width:
                        search_tree(ids, points, low, high, query_id, query, k, found)
        rows = [(q, -i, s) for (q, _), found in zip(asked, best) for s, i in found]
        yield pd.DataFrame(np.array(rows, np.int64).reshape(-1, 3), columns=["query_id", "vec_id", "score"])

    return trees.mapInPandas(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of longs whose
    products must fit in a long. Queries are the rows of ``vectors`` that meet
    ``is_query``; a query's own id is no candidate. Ties go to the smaller
    ``vec_id``, and a query with fewer candidates gets them all. Rows with a
    NULL id or vector take no part, and vectors of different lengths aren't
    compared. Repeated rows count once.
    """
    usable = checkpointed(vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
                          .select("vec_id", "vector").dropDuplicates(["vec_id"]))
    queries = usable.filter(is_query)
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    trees = _trees(usable)
    parts = []
    for block in range(blocks):
        # A block is about BLOCK_QUERIES rows, however many there are in all.
        asked = queries.filter(F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)) == block)
        parts.append(checkpointed(_search(trees, asked.toPandas(), k)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
