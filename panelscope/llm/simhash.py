"""Near-duplicate groups by SimHash, found through anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit of some 31-bit half (the two bits left over only help). Each half is
therefore searched with threshold one. The anchors of a half are the codewords
of the Hamming code of length 31: every value lies within one bit of exactly
one codeword, so the covering radius is one. A fingerprint is copied to every
anchor within radius plus threshold, two bits: at most 16 anchors a half. The
nearest of them is its home. Of two values one bit apart, each is copied to the
other's home, so comparing the fingerprints of each anchor misses no link.

Equal fingerprints are grouped first. What an anchor yields is one link per
fingerprint to the least of its linked group, never all pairs. Anchors with
many fingerprints are split into pairs of parts that are compared separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.llm.components import connected_components
from panelscope.llm.text import checkpointed, one_row_each, whole_text

HALF = 31
#: Fingerprints in one part of a crowded anchor; a comparison holds two parts.
PART = 20_000


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit SimHash of ``text`` over shingles of ``words`` words.

    Only A-Z are lower-cased. Words lie between the white space characters
    space and tab to carriage return. A text with fewer words is one shingle;
    a text with none has fingerprint zero. A bit is set if it is set in over
    half of the shingles' XXH64 values (seed 42), repeats included.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    size = min(words, len(parts))
    starts = np.concatenate(([0], ends[: len(parts) - size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    set_in = (counts @ bits.astype(np.int64)).ravel()
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def text_fingerprint(words: int) -> Column:
    """The fingerprint (long) of each document's text; NULL texts count as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(whole_text().cast("binary"))


def _shifts() -> list[list[int]]:
    """By syndrome, what leads from a value to each codeword within two bits, the nearest first."""
    bit = lambda i: 1 << (i - 1)
    return [[0]] + [
        [bit(s)] + [bit(i) | bit(i ^ s) for i in range(1, HALF + 1) if i < i ^ s]
        for s in range(1, HALF + 1)
    ]


def anchors_of(value: Column) -> Column:
    """The codewords within two bits of a 31-bit ``value``, its home first."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, HALF + 1) if i >> k & 1)
        syndrome = syndrome + F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(mask))) % 2, k)
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _shifts()])
    return F.transform(F.element_at(table, (syndrome + 1).cast("int")), lambda shift: value.bitwiseXOR(shift))


def _copies(prints: DataFrame) -> DataFrame:
    """``node, fingerprint`` copied to its anchors; ``anchor`` holds the half in its top bit."""
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF).bitwiseAND(F.lit((1 << HALF) - 1))
    halves = [
        prints.select("node", "fingerprint", F.posexplode(anchors_of(v)).alias("nth", "anchor"))
        .withColumn("anchor", F.col("anchor").bitwiseOR(F.lit(half << HALF)))
        for half, v in enumerate((low, high))
    ]
    return halves[0].unionByName(halves[1]).withColumn("home", F.col("nth") == 0).drop("nth")


def _linked(node: np.ndarray, print_: np.ndarray, home: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that join each group of fingerprints within ``bits`` of a next one, searched from home rows."""
    free = np.ones(len(node), bool)
    for seed in np.flatnonzero(home):
        if not free[seed]:
            continue
        free[seed] = False
        rest = np.flatnonzero(free)
        queue = [seed]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(print_[rest] ^ print_[at]) <= bits
            if near.any():
                found, rest = rest[near], rest[~near]
                free[found] = False
                queue.extend(found.tolist())
                yield from ((int(node[seed]), int(x)) for x in node[found])


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all ``node``s whose ``fingerprint``s differ in at most ``bits`` (up to 3)."""
    if not 0 <= bits <= 3:
        raise ValueError("the anchors cover up to three differing bits")
    copies = _copies(prints)
    crowded = checkpointed(
        copies.groupBy("anchor").count().filter(F.col("count") > PART)
        .select("anchor", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    if crowded.isEmpty():
        placed = copies.withColumn("cell", F.lit(0))
    else:
        # Each pair of parts is one cell, so any two fingerprints of an anchor meet in some cell.
        part = F.pmod(F.hash("fingerprint"), F.col("parts"))
        cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
        placed = copies.join(crowded, "anchor", "left").withColumn(
            "cell", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(cells))).drop("parts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = (rows["anchor"].to_numpy() == rows["anchor"].iloc[-1]) & (
                rows["cell"].to_numpy() == rows["cell"].iloc[-1])
            kept = rows[last]
            yield _pairs(rows[~last])
        if kept is not None:
            yield _pairs(kept)

    def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, cell = rows["anchor"].to_numpy(), rows["cell"].to_numpy()
        node, print_, home = (rows[c].to_numpy() for c in ("node", "fingerprint", "home"))
        print_ = print_.view(np.uint64)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])]) if len(rows) else []
        ends = np.r_[new[1:], len(rows)] if len(rows) else []
        out = []
        if len(rows):
            homes = np.add.reduceat(home.astype(np.int64), new)
            for i in np.flatnonzero((homes > 0) & (ends - new > 1)):
                span = slice(new[i], ends[i])
                out.extend(_linked(node[span], print_[span], home[span], bits))
        return pd.DataFrame(np.array(out, np.int64).reshape(-1, 2), columns=["a", "b"])

    return (
        placed.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
        .select("anchor", "cell", "node", "fingerprint", "home")
        .mapInPandas(compare, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words share fingerprint zero and are linked like any other. Rows
    with a NULL ``doc_id`` get the component of their group. Repeated rows
    give repeated results. Other columns are not read.
    """
    return _grouped(docs, words, bits).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """``doc_id, fingerprint, first`` of every document, ``first`` being the document that its group keeps.

    That is the smallest ``doc_id`` with its ``fingerprint``; NULL ids come last.
    """
    prints = checkpointed(docs.select("doc_id", text_fingerprint(words).alias("fingerprint")))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    # Fingerprints are linked by their own value: ids may be missing or shared.
    found = connected_components(links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), bits))
    parts = checkpointed(nodes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    least = checkpointed(parts.groupBy("component").agg(F.min("first").alias("first")))
    groups = parts.drop("first").join(least, "component").drop("component")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "first")


def drop_near_copies(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest ``doc_id``."""
    groups = checkpointed(_grouped(docs, words, bits))
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("fingerprint") == F.col("first.fingerprint")))
    return one_row_each(docs, groups, kept.select("doc_id", F.col("fingerprint").alias("mark")), text_fingerprint(words))
