"""Repeated passages across documents, found with suffix arrays.

Texts are compared as UTF-8. To bring equal passages together without moving
every suffix, each string of ``least`` bytes is assigned to one anchor: the
32-byte piece inside it whose hash is smallest. Equal strings have equal
anchors, so only the surroundings of anchors that occur more than once are
compared, those of one anchor together. Surroundings that are equal as a whole
are told by a 64-bit hash beside the anchor's own, and only the earliest of them
is moved and compared with those that differ. An anchor with very many different
surroundings, such as a common line, is told apart by more and more of the text
beside it until no group is too large for one suffix array.

They are indexed by an enhanced suffix array. A scan with a stack lists its
common-prefix intervals. An interval is a maximal repeat if its occurrences
differ in the byte before them as well as in the byte after. All occurrences of
a maximal repeat but the earliest are repeats of earlier text, and together
they cover exactly what also starts earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, whole_text

PIECE = 32
#: Bytes of surroundings that one suffix array covers, and of texts whose anchors are sought together.
INDEXED, SCANNED = 1 << 20, 1 << 21
#: Different surroundings of one anchor that are compared as they are.
CROWDED = 8_000


def _words_at(text: np.ndarray, kind: str) -> np.ndarray:
    """The 8 bytes from each position on as one number; ``text`` needs 8 bytes to spare."""
    return np.ndarray((len(text) - 7,), kind, text.tobytes(), strides=(1,)).astype(np.uint64)


def anchors(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """``nth text, hash, first start, last start, place`` of every anchor.

    The starts are those of the strings of ``least`` bytes that belong to it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    if not len(sizes) or sizes.max() < least:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none, none
    begin = np.cumsum(sizes) - sizes
    words = _words_at(np.frombuffer(b"".join(texts) + bytes(PIECE), np.uint8), "<u8")
    with np.errstate(over="ignore"):
        mixed = np.zeros(len(words) - PIECE + 8, np.uint64)
        for at in range(0, PIECE, 8):
            mixed = (mixed ^ words[at: at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
    # The place in the low half settles ties: the first of equal pieces counts.
    lowest = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)
    window, reach = least - PIECE + 1, 1
    while 2 * reach <= window:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if window > reach:
        lowest = np.minimum(lowest[: reach - window], lowest[window - reach:])
    starts = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), starts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    place = (lowest[begin[text] + start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[new[1:], len(text)] - 1
    return text[new], mixed[place[new]], start[new], start[last], place[new] - begin[text[new]]


def suffix_array(text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and their ranks by the first 7, 14, 28, ... bytes until that covers the longest.

    A suffix ends after ``room`` bytes, and comes before all that go on from there.
    """
    # Seven bytes, zeros from the end on, then how many there are: a suffix that ends comes before one that has zeros.
    held = np.minimum(room, 7).astype(np.uint64)
    inside = ~np.uint64(0) << (np.uint64(64) - np.uint64(8) * held)
    key = (_words_at(np.r_[text, np.zeros(7, np.uint8)], ">u8") & inside) | held
    order = np.argsort(key)
    rank, ranks, step, longest = np.empty(len(text), np.int64), [], 7, room.max()
    slots, starts = np.arange(len(text)), np.r_[True, np.diff(key[order]) != 0]
    while True:
        # A suffix ranks by the first place of those that are equal so far, counted from 1.
        rank[order[slots]] = np.maximum.accumulate(np.where(starts[slots], slots, 0)) + 1
        ranks.append(rank)
        slots = slots[~(starts & np.r_[starts[1:], True])[slots]]
        if step >= longest or not len(slots):
            return order, ranks
        # Only suffixes that are still equal to others are sorted on, each within the places of its equals.
        at, rank = order[slots], rank.copy()
        after = np.where(room[at] > step, rank[np.minimum(at + step, len(text) - 1)], 0)
        key = (rank[at] << 32) | after
        within = np.argsort(key)
        order[slots], key = at[within], key[within]
        starts[slots] = np.r_[True, key[1:] != key[:-1]]
        step *= 2


def common_prefix(text: np.ndarray, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``, where the first of them ends."""
    size, end = np.zeros(len(a), np.int64), len(text) - 1
    for level in range(len(ranks) - 1, -1, -1):
        i, j = a + size, b + size
        same = (np.maximum(i, j) <= end) & (ranks[level][np.minimum(i, end)] == ranks[level][np.minimum(j, end)])
        size += same * (7 << level)
    for _ in range(6):
        i, j = a + size, b + size
        size += (np.maximum(i, j) <= end) & (text[np.minimum(i, end)] == text[np.minimum(j, end)])
    return np.minimum(size, most)


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of each maximal repeat of at least ``least`` bytes.

    Occurrences are places in the joined ``texts``; none spans two texts.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    order, ranks = suffix_array(text, ends - np.arange(len(text)))
    order = order[ends[order] - order >= least]
    room = ends[order] - order
    shared = common_prefix(text, ranks, order[:-1], order[1:], np.minimum(room[:-1], room[1:]))
    shared = np.r_[0, shared, 0]
    before = np.where(np.r_[True, ends[1:] != ends[:-1]], -1 - np.arange(len(text)), np.r_[0, text[:-1]].astype(np.int64))
    before = before[order]
    # In a run of suffixes that share enough, one place where neighbours differ on the left makes the run diverse.
    differs = np.cumsum(np.r_[0, 0, before[1:] != before[:-1]])
    breaks = np.flatnonzero(shared < least)
    for lo, hi in zip(breaks[:-1].tolist(), breaks[1:].tolist()):
        if hi - lo < 2 or differs[hi] == differs[lo + 1]:
            continue
        stack: list[tuple[int, int]] = []
        for at in range(lo + 1, hi + 1):
            depth, left = int(shared[at]) if at < hi else 0, at - 1
            while stack and stack[-1][0] > depth:
                length, left = stack.pop()
                if differs[at] > differs[left + 1]:
                    yield length, order[left:at]
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, left))


def _earlier(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Spans ``doc_id, start, end`` of ``rows`` (``doc_id, start, body``, each body once) that repeat earlier text."""
    bodies = rows["body"].tolist()
    sizes = np.array([len(b) for b in bodies], np.int64)
    own = np.repeat(np.arange(len(bodies)), sizes)
    doc = rows["doc_id"].to_numpy()
    place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + rows["start"].to_numpy()[own]
    turn = np.unique(doc, return_inverse=True)[1][own]
    size = np.zeros(len(own), np.int64)
    for length, at in maximal_repeats(bodies, least):
        first = np.lexsort((place[at], turn[at]))[0]
        later = at[(turn[at] != turn[at[first]]) | (place[at] != place[at[first]])]
        size[later] = np.maximum(size[later], length)
    # Repeats lie within each other and overlap: one span for each run of bytes that they cover.
    at = np.flatnonzero(size)
    end = np.maximum.accumulate(at + size[at])
    opens = np.flatnonzero(np.r_[True, (own[at][1:] != own[at][:-1]) | (at[1:] > end[:-1])][: len(at)])
    closes = np.r_[opens[1:], len(at)][: len(opens)] - 1
    start = at[opens]
    return pd.DataFrame({"doc_id": doc[own[start]], "start": place[start], "end": place[start] + end[closes] - start})


def _marks(ids: pa.Array, texts: pa.Array, least: int) -> pa.RecordBatch:
    """``doc_id, anchor, body, span`` of every anchor in some texts, ``body`` being a hash of its surroundings.

    Surroundings that occur earlier in the same texts need no comparison: they
    are merged to runs, which have no ``body``.
    """
    found, held, size, begin = [], [], 0, 0
    for n, value in enumerate(texts, 1):
        held.append(value.as_py())
        size += len(held[-1])
        if size > SCANNED or n == len(texts):
            nth, anchor, first, last, _ = anchors(held, least)
            hashes = [xxhash.xxh3_64_intdigest(held[t][a:b])
                      for t, a, b in zip(nth.tolist(), first.tolist(), (last + least).tolist())]
            found.append((nth + begin, anchor, np.array(hashes, np.uint64), first, last + least))
            held, size, begin = [], 0, n
    nth, anchor, body, start, end = (np.concatenate(x) for x in zip(*found))
    turn = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1][nth]
    order = np.lexsort((start, turn, body))
    new = np.r_[True, body[order][1:] != body[order][:-1]][: len(order)]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = (turn != turn[earliest]) | (start != start[earliest])
    at = np.flatnonzero(copy)
    opens = np.flatnonzero(np.r_[True, (nth[at][1:] != nth[at][:-1]) | (start[at][1:] > end[at][:-1])][: len(at)])
    closes = np.r_[opens[1:], len(at)][: len(opens)] - 1
    rows = np.r_[np.flatnonzero(~copy), at[opens]]
    ends = np.r_[end[~copy], end[at[closes]]]
    runs = np.arange(len(rows)) >= len(rows) - len(opens)
    # Runs only pass through the comparison: any anchor does, and their own would crowd one task.
    spread = np.where(runs, anchor[rows] ^ np.arange(len(rows), dtype=np.uint64), anchor[rows])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(nth[rows])), pa.array(spread.view(np.int64)),
         pa.array(body[rows].view(np.int64), mask=runs), pa.array(start[rows] << 32 | ends)],
        names=["doc_id", "anchor", "body", "span"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select("doc_id", whole_text().cast("binary").alias("text"))


def _told_apart(around: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Surroundings of crowded anchors (``doc_id, start, body``), regrouped by more of their text.

    A string of ``least`` bytes that holds a shorter known piece reaches beyond
    it by half of what is missing, on the left or else on the right. Each body
    is cut into the strings of either kind, which are grouped by the longer
    piece that they hold. What is still crowded is cut again. In the end the
    piece is the string itself, so groups get small whatever the texts.

    Returns spans ``doc_id, start, end`` that repeat an earlier body whole, and
    the earliest place of every other body with its group, as ``anchor``.
    """
    @F.pandas_udf("int")
    def anchor_place(bodies: pd.Series) -> pd.Series:
        return pd.Series(anchors(bodies.tolist(), least)[4], dtype="int32")

    known, copies, settled = PIECE, [], []
    rows = around.select("doc_id", "start", "body", anchor_place("body").alias("at"))
    while True:
        more = (least - known + 1) // 2
        known += more
        turn = F.col("at") - more + 1  # the first start of a string that reaches further to the right
        skipped = F.greatest(turn, F.lit(0))
        sides = F.array(
            F.when(turn > 0, F.struct("start", F.substring("body", F.lit(1), turn - 1 + least).alias("body"),
                                      (turn - 1).alias("at"))),
            F.when(F.octet_length("body") - least >= skipped, F.struct(
                (F.col("start") + skipped).alias("start"),
                F.substring("body", skipped + 1, F.octet_length("body")).alias("body"), (F.col("at") - skipped).alias("at"))))
        parts = checkpointed(
            rows.select("doc_id", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("side")).select("doc_id", "side.*")
            .withColumn("anchor", F.xxhash64(F.substring("body", F.col("at") + 1, F.lit(known)))))
        bodies = checkpointed(parts.groupBy("anchor", "body", "at").agg(F.min(F.struct("doc_id", "start")).alias("first")))
        copies.append(parts.join(bodies, ["anchor", "body", "at"]).filter(F.struct("doc_id", "start") != F.col("first")).select(
            "doc_id", "start", (F.col("start") + F.octet_length("body")).alias("end")))
        bodies = bodies.select("anchor", "first.doc_id", "first.start", "body", "at")
        crowded = checkpointed(bodies.groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor"))
        settled.append(bodies.join(crowded, "anchor", "left_anti").drop("at"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, copies), reduce(DataFrame.unionByName, settled)
        rows = bodies.join(crowded, "anchor", "left_semi")


def repeated_spans(docs: DataFrame, least: int = 100) -> DataFrame:
    """``doc_id, spans`` of the documents with repeats: what also starts earlier, as ``start, end`` in bytes.

    Earlier means in a document with a smaller ``doc_id``, or before in the same.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _marks(batch.column(0), batch.column(1), least)

    texts = _texts(docs)
    equal = Window.partitionBy("anchor", "body").orderBy("doc_id", "span")
    beside = Window.partitionBy("anchor")
    place = F.struct("doc_id", "span")
    marks = (
        texts.mapInArrow(find, f"doc_id {kind}, anchor long, body long, span long")
        .repartition("anchor").sortWithinPartitions("anchor", "body", "doc_id", "span")
        .withColumn("copy", F.col("body").isNull() | (place != F.first(place).over(equal)))
        .withColumn("bodies", F.count(F.when(~F.col("copy"), 1)).over(beside))
        .withColumn("compared", ~F.col("copy") & (F.min("body").over(beside) != F.max("body").over(beside)))
    )
    # Places of one document together: the texts are then moved once, whatever their anchors.
    mark = F.struct("anchor", "span", (F.col("bodies") > CROWDED).alias("crowded"))
    found = checkpointed(
        marks.filter("copy OR compared").groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("copy"), F.col("span"))).alias("copies"),
            F.collect_set(F.when(F.col("compared"), mark)).alias("marks"))
    )
    start, end = F.shiftright("mark.span", 32), F.col("mark.span").bitwiseAND(F.lit(0xFFFFFFFF))
    surroundings = checkpointed(
        texts.join(found.filter(F.size("marks") > 0), "doc_id").select("doc_id", "text", F.explode("marks").alias("mark"))
        .select("mark.anchor", "mark.crowded", "doc_id", start.alias("start"),
                F.substring("text", (start + 1).cast("int"), (end - start).cast("int")).alias("body"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_ = (held["anchor"] == held["anchor"].iloc[-1]).to_numpy()
            if held["body"].str.len().sum() >= INDEXED and not open_.all():
                yield from spans_of(held[~open_])
                held = held[open_]
        if held is not None:
            yield from spans_of(held)

    def spans_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # Only rows that repeat a document whole bring a body twice.
        anchor, body = rows["anchor"].to_numpy(), rows["body"].to_numpy()
        once = rows[np.r_[True, (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1])]]
        once = once[once["anchor"].duplicated(keep=False)]
        if len(once):
            yield _earlier(once, least)

    copies = found.select("doc_id", F.explode("copies").alias("span")).select(
        "doc_id", F.shiftright("span", 32).alias("start"), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)).alias("end"))
    around, crowded = (surroundings.filter(c).drop("crowded") for c in ("NOT crowded", "crowded"))
    if not crowded.isEmpty():
        more_copies, told_apart = _told_apart(crowded, least)
        copies, around = copies.unionByName(more_copies), around.unionByName(told_apart)
    compared = (
        around.repartition("anchor").sortWithinPartitions("anchor", "body", "doc_id", "start")
        .mapInPandas(compare, f"doc_id {kind}, start long, end long")
    )
    return copies.unionByName(compared).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every row.

    ``removed`` lists the maximal runs of bytes that repeat earlier text as
    ``start, end``, and ``kept`` is the rest of the text. NULL texts count as
    empty. Rows that repeat a ``doc_id`` with the same text are treated as one
    document. Rows without an id are left whole. Other columns are not read.
    """
    spans = repeated_spans(docs, least).withColumn("spans", F.array_sort("spans"))

    @F.pandas_udf("removed array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            runs: list[dict[str, int]] = []
            for span in spans if spans is not None else ():
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append({"start": span["start"], "end": span["end"]})
            edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(text)]
            rows.append((runs, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    named = _texts(docs).join(spans, "doc_id", "left")
    unnamed = docs.filter("doc_id IS NULL").select("doc_id", whole_text().cast("binary").alias("text"))
    cut_texts = named.unionByName(unnamed, allowMissingColumns=True).withColumn("cut", cut("text", "spans"))
    return cut_texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.removed", "cut.kept")
