"""Exact de-duplication of an incoming batch against an immutable snapshot.

Texts are equal when they are identical after every run of white space is
replaced by one space. The snapshot's distinct digests are split into shards,
each with a static binary-fuse filter. An incoming digest whose filter says no
is certainly new, so it is only grouped with the rest of its batch. The others
join the snapshot's exact buckets, and the bytes of all texts that share a
digest are compared before they count as equal.

Digests are grouped first. For the check of the bytes the texts are moved once,
to the ids that share a digest, and only the least and the greatest text of a
digest are kept of each task. The groups are joined back to all rows by digest:
there a text with very many copies is a large key, which Spark splits as the
rows are small.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.llm.fuse_filter import FuseFilter, build_filter
from panelscope.llm.text import checkpointed, one_row_each, single_spaced, whole_text

#: Distinct digests per filter: its build then takes some 50 MB.
KEYS_PER_FILTER = 500_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def snapshot_filters(digests: DataFrame, shards: int) -> DataFrame:
    """One filter per shard over the distinct ``digest`` values of a snapshot."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        f = build_filter(keys["key"].to_numpy())
        return pd.DataFrame([[keys["shard"].iloc[0], f.seed, f.segment, f.segments, f.slots.tobytes()]],
                            columns=["shard", "seed", "segment", "segments", "slots"])

    return _keyed(digests, shards).groupBy("shard").applyInPandas(
        build, "shard int, seed int, segment int, segments int, slots binary")


def _keyed(digests: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select("digest", key.alias("key"), F.pmod(F.hash(key), F.lit(shards)).alias("shard"))


def screen(digests: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """``digest`` values of a batch with ``maybe_stored``: False if certainly not in the snapshot."""
    import numpy as np

    def test(keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(keys), bool)
        for f in stored.itertuples():
            found |= FuseFilter(f.seed, f.segment, f.segments, np.frombuffer(f.slots, np.uint8)).contains(
                keys["key"].to_numpy())
        return pd.DataFrame({"digest": keys["digest"], "maybe_stored": found})

    return _keyed(digests, shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        test, "digest string, maybe_stored boolean")


def _buckets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def duplicate_groups(
    docs: DataFrame,
    in_snapshot: Column,
    digest: Callable[[Column], Column] = text_digest,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``in_snapshot`` tells the stored documents from the incoming batch. Of
    equal texts the row with the smallest ``doc_id`` is kept, on either side.
    NULL counts as the empty text, which is a text like any other. Rows that
    repeat a ``doc_id`` with the same text are all marked alike. NULL ids are
    never chosen over others. Other columns are not read. An empty table gives
    an empty result.
    """
    text = single_spaced(whole_text())
    rows = checkpointed(docs.select(
        "doc_id", digest(text).alias("digest"), text_digest(text).alias("text_sha256"),
        F.coalesce(in_snapshot, F.lit(False)).alias("stored")))
    stored = _buckets(rows.filter("stored"))
    incoming = checkpointed(_buckets(rows.filter("NOT stored")))
    # Incoming digests are screened in the same shards, so the larger side counts.
    shards = max(1, math.ceil(max(rows.filter("stored").count(), incoming.count()) / KEYS_PER_FILTER))
    flags = screen(incoming, snapshot_filters(stored, shards), shards)
    screened = checkpointed(incoming.join(flags, "digest"))
    merged = (
        stored.unionByName(screened.filter("maybe_stored").drop("maybe_stored"))
        .groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    groups = merged.unionByName(screened.filter("NOT maybe_stored").drop("maybe_stored"))
    found = checkpointed(rows.join(groups, "digest").drop("stored"))
    found = _apart(docs, found)
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _apart(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` after a check of the bytes: texts that differ but share a digest get groups of their own."""
    shared = found.filter("group_size > 1").select(F.col("doc_id").alias("_id"), "digest").distinct()
    texts = docs.select("doc_id", single_spaced(whole_text()).alias("body")).join(
        shared, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    # Least and greatest text of a digest are combined before the shuffle, however many copies there are.
    unequal = checkpointed(
        texts.groupBy("digest").agg(F.min("body").alias("a"), F.max("body").alias("b"))
        .filter("a <> b").select("digest"))
    if unequal.isEmpty():
        return found
    mixed = texts.join(unequal, "digest").withColumn("text_sha256", text_digest(F.col("body")))
    true_groups = mixed.groupBy("digest", "text_sha256", "body").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("body")
    again = found.join(unequal, "digest", "left_semi").drop("keep_id", "group_size")
    return found.join(unequal, "digest", "left_anti").unionByName(
        again.join(true_groups, ["digest", "text_sha256"]))


def drop_exact_copies(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest ``doc_id``."""
    groups = checkpointed(duplicate_groups(docs, in_snapshot))
    kept = groups.filter("kept").select("doc_id", F.col("text_sha256").alias("mark"))
    return one_row_each(docs, groups, kept, text_digest(single_spaced(whole_text())))
