"""Alignment of the tokens that two tokenizers make of the same texts.

Both cut a text into runs of its bytes. Where a token of each ends at the same
byte, a group of tokens on one side stands for a group on the other. These
places are found by a galloping intersection of the two ascending lists of ends:
every end of the shorter list is sought in the longer one from a guess on, first
by steps that double, then by halving what they enclose. The rank that is found
also tells which tokens of the longer list a token overlaps.

How often two tokens stand for each other in the corpus is counted by documents.
Pairs of tokens are kept packed, and the counts of the most frequent pairs, a
fixed number, are sent to all tasks. Only the other pairs are shuffled.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, whole_text

#: How text is split into words before bytes are merged; the rank file doesn't say.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are aligned at a time, and pairs that are counted at a time.
CHUNK, HELD = 1 << 20, 1 << 21
#: Words whose tokens a worker remembers before it starts afresh, about 200 bytes each.
REMEMBERED = 500_000
#: Pairs whose counts are sent to all tasks: 16 bytes each.
COMMON = 300_000


def gallop(short: np.ndarray, long: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the rank in ``long`` of the first value that isn't smaller.

    Both are ascending and end with the same value. All searches go on in step,
    each from its own ``guess`` in the direction of its value.
    """
    low, high = np.zeros(len(short), np.int64), np.full(len(short), len(long) - 1)
    ahead = long[guess] < short
    for up in (True, False):
        left, at, step = np.flatnonzero(ahead == up), guess[ahead == up], 1
        while len(left):
            if up:
                low[left] = at + 1
                at = np.minimum(at + step, len(long) - 1)
                going = long[at] < short[left]
                high[left[~going]] = at[~going]
            else:
                high[left] = at
                at = np.maximum(at - step, 0)
                going = (long[at] >= short[left]) & (at > 0)
                reached = ~going & (long[at] < short[left])
                low[left[reached]] = at[reached] + 1
            left, at, step = left[going], at[going], 2 * step
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = long[middle] < short[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return high


def overlaps(
    a: np.ndarray, b: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Common ends of two tokenizations and their overlapping tokens.

    ``a`` and ``b`` hold the end of every token, ascending, and share the last.
    ``known`` are the ranks in both of some common ends, the last included:
    searches start in proportion between them.
    Returns the ranks of the common ends in ``a`` and in ``b``, then the ranks
    in ``a`` and in ``b`` of every pair of tokens that have a byte in common.
    """
    if len(a) > len(b):
        in_b, in_a, right, left = overlaps(b, a, known and known[::-1])
        return in_a, in_b, left, right
    if not len(a):
        return (np.zeros(0, np.int64),) * 4
    ranks_a, ranks_b = known or (np.array([len(a) - 1]), np.array([len(b) - 1]))
    last = gallop(a, b, np.interp(a, np.r_[0, a[ranks_a]], np.r_[0, ranks_b]).astype(np.int64))
    common = b[last] == a
    first = np.r_[0, last[:-1] + common[:-1]]
    partners = last - first + 1
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    return np.flatnonzero(common), last[common], left, right


class ByteTokens:
    """A byte-level tokenizer from a file of ranks."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.pieces[rank] = token


class PieceTokens:
    """A tokenizer of pieces that writes a space as U+2581 and puts one before every text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError("a piece of this model joins two words")


class WordTokens(dict):
    """The ids of both tokenizers by word, or None for a word that doesn't stand for itself.

    Neither tokenizer joins what a space separates, so a text has the tokens of
    its words in turn, each with the space before it. This doesn't hold beside
    other white space, nor for words that the piece tokenizer spells differently.
    """

    def __init__(self, a: ByteTokens, b: PieceTokens) -> None:
        super().__init__()
        self.a, self.b = a, b

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        found = None
        if word and not word[0].isspace() and not word[-1].isspace():
            found = self.together(word, self.b.model.encode(word))
        self[word] = found
        return found

    def together(self, text: str, b: list[int]) -> tuple[bytes, bytes] | None:
        """The ids of a space and ``text``, 4 bytes each, or None if the pieces ``b`` spell something else."""
        whole = f" {text}"
        if b"".join(map(self.b.pieces.__getitem__, b)) != whole.encode("utf-8", "replace"):
            return None
        return tuple(struct.pack(f"<{len(ids)}i", *ids) for ids in (self.a.encoding.encode_ordinary(whole), b))

    def ids(self, text: str) -> tuple[bytes, bytes] | None:
        """The same for a text of any length; an empty one has none."""
        if not text:
            return None
        if len(self) > REMEMBERED:
            self.clear()
        words = list(map(self.__getitem__, text.split(" ")))
        if None in words:
            return self.together(text, self.b.model.encode(text))
        return b"".join([a for a, _ in words]), b"".join([b for _, b in words])


class Aligner:
    """Aligns texts, of which each chunk is treated as one long text: documents end at common ends."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        a, b = ByteTokens(ranks), PieceTokens(model)
        self.words, self.side = WordTokens(a, b), len(b.pieces)
        self.size_a, self.size_b = (np.array(list(map(len, t.pieces)), np.int64) for t in (a, b))
        # Every id as it is written before a comma, between the two sides of a group and at its end.
        self.written = [b"%d%s" % (i, mark) for i in range(max(len(a.pieces), self.side)) for mark in (b",", b"|", b";")]

    def align(self, texts: list[str]) -> list[tuple]:
        """``n_a, n_b, n_groups, n_links, groups, links`` of every text."""
        rows: list[tuple] = [(0, 0, 0, 0, b"", b"")] * len(texts)
        found = {i: ids for i, text in enumerate(texts) if (ids := self.words.ids(text))}
        if not found:
            return rows
        a, b = (np.frombuffer(b"".join(ids), "<i4").astype(np.int64) for ids in zip(*found.values()))
        last_a, last_b = (np.cumsum([len(x) // 4 for x in ids]) for ids in zip(*found.values()))
        in_a, in_b, left, right = overlaps(
            np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), (last_a - 1, last_b - 1))
        # Written group by group: a token comes after those of its side and after the other side's in the groups before.
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[in_a], ends_b[in_b] = 1, 2
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) // 2 - ends_b // 2
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.r_[0, in_b + 1][group_a]] = 3 * a + ends_a
        text[np.arange(len(b)) + (in_a + 1)[group_b]] = 3 * b + ends_b
        pair = a[left] * self.side + b[right]
        groups, links = np.searchsorted(in_a, last_a), np.searchsorted(left, last_a)
        for i, *spans in zip(found, *(zip(np.r_[0, x[:-1]].tolist(), x.tolist()) for x in (last_a, last_b, groups, links))):
            (a0, a1), (b0, b1), (g0, g1), (l0, l1) = spans
            written = b"".join(map(self.written.__getitem__, text[a0 + b0:a1 + b1].tolist()))
            rows[i] = (a1 - a0, b1 - b0, g1 - g0, l1 - l0, written[:-1], packed(pair[l0:l1]))
        return rows


@lru_cache(1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """One aligner for all tasks that a worker runs, so that they share what it remembers."""
    return Aligner(ranks, model)


def packed(pairs: np.ndarray) -> bytes:
    """Different ``pairs`` and how often each occurs, compressed."""
    found, times = np.unique(pairs, return_counts=True)
    return zlib.compress(np.r_[np.diff(found, prepend=0), times].astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpacked(links: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`packed` was given: the different pairs and how often each occurs."""
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = np.frombuffer(zlib.decompress(links), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0]
    steps, times = np.split(values, 2)
    return np.cumsum(steps), times


def aligned(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` of every row.

    A is the byte-level tokenizer with these ``ranks`` and reads a space and the
    text; B is the piece ``model``, which puts the space there itself. ``groups``
    has the ids of both between common ends, as in ``a1,a2|b1;a3|b2,b3``, and
    ``links`` the packed pairs of tokens that have a byte in common. Special
    tokens in a text are plain text. NULL and empty texts, and those that B
    doesn't spell as they are, have zeros and an empty text. Rows that repeat a
    document stand for themselves. Other columns are not read.
    """
    names, types = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"], [pa.int64()] * 4 + [pa.binary()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, begin = np.cumsum(pa.compute.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False)), 0
            while begin < len(batch):
                done = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, done + CHUNK)))
                rows = aligner(ranks, model).align(batch.column(1).slice(begin, end - begin).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=["doc_id", *names])
                begin = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups binary, links binary")


def pair_counts(aligned: DataFrame, side: int) -> DataFrame:
    """``pair, documents, best``: how many documents link each pair, and whether no pair of its A token has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))),
                                              names=["pair", "documents"])

        held, size = [], 0
        for batch in batches:
            for links in batch.column(0):
                held.append(unpacked(links.as_py())[0])
                size += len(held[-1])
                if size > HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = aligned.select("links").mapInArrow(run, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents"))
    token = Window.partitionBy(F.floor(F.col("pair") / side))  # as many rows as B has tokens, at most
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(token))


def with_link_counts(aligned: DataFrame, side: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of ``links``.

    A link counts as many documents as have its pair of tokens. ``count_sum``
    adds these up over a document's links, and ``n_best`` counts the links whose
    pair is the most frequent one of its A token. ``side`` is B's number of
    tokens. Columns may have been added to or dropped from ``aligned`` before.
    """
    rows = checkpointed(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = checkpointed(pair_counts(rows, side))
    common = counts.orderBy(F.desc("documents"), "pair").limit(COMMON).toPandas().sort_values("pair")
    pairs, documents, best = (common[c].to_numpy() for c in ("pair", "documents", "best"))
    best = best.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for links in batch.column(1):
                found, times = unpacked(links.as_py())
                at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
                known = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
                at, often = at[known], times[known]
                rows.append((int(often @ best[at]), int(often @ documents[at]), found[~known].tolist(), times[~known].tolist()))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["_row", "_best", "_sum", "_pairs", "_times"])

    looked_up = checkpointed(rows.select("_row", "links").mapInArrow(
        run, "_row long, _best long, _sum long, _pairs array<long>, _times array<long>"))
    rare = (
        looked_up.select("_row", F.explode(F.arrays_zip("_pairs", "_times")).alias("x"))
        .select("_row", F.col("x._pairs").alias("pair"), F.col("x._times").alias("times")).join(counts, "pair")
        .select("_row", (F.col("best").cast("long") * F.col("times")).alias("_best"),
                (F.col("documents") * F.col("times")).alias("_sum"))
    )
    sums = looked_up.select("_row", "_best", "_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("_best").alias("n_best"), F.sum("_sum").alias("count_sum"))
    return rows.drop("links").join(sums, "_row").drop("_row")


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The rank file and the piece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model")
