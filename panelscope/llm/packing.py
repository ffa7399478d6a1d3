"""Packing tokenized documents into training windows by multiway differencing.

Every task tokenizes its own documents and packs them in batches, so no text is
shuffled and a task holds one batch at a time. Documents longer than a window
fill whole windows first. The pieces left over are spread over as few windows
as could hold them by the Karmarkar-Karp method: each piece starts as a
partition of its own with one filled window, and the two partitions that are
least balanced are merged again and again, the fullest windows of one with the
emptiest of the other. If the fullest window then exceeds the capacity, the
number of windows rises and the batch is dealt out again.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelscope.llm.text import whole_text

#: Token id that ends every document.
END = 1
#: Windows' worth of pieces that are packed together.
BATCH_WINDOWS = 64
#: Words in each of the two generations that a worker remembers, about 170 bytes each.
REMEMBERED = 700_000

#: A word of letters that a full stop or comma closes, which is a token of its own.
_CLOSED = re.compile(rb"(?s:.*)(?:[a-z0-9]|\xc3[\xa0-\xb6\xb8-\xbf])[.,]")
_WORD = re.compile(rb"\S+")
#: Words that neither the normalizer nor the word splitter of the tokenizer changes.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens(dict):
    """Token ids (little-endian, 4 bytes each) by word.

    For a byte-level tokenizer that lower-cases and drops white space. Such a
    tokenizer never joins what white space separates, so the ids of a text are
    those of its words in turn, and each word is tokenized once. When too many
    are remembered, those that are not met again before the next time are lost.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if (found := self.older.pop(word, None)) is not None:
            self[word] = found
            return found
        if word[-1] in b".," and _CLOSED.fullmatch(word):
            found = self[word] = self[word[:-1]] + self[word[-1:]]
            return found
        text = word.decode("utf-8", "replace")
        if _PLAIN.fullmatch(text):
            spelled = text if text.isascii() else "".join(map(self.letters.__getitem__, word))
            ids = [token.id for token in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: bytes) -> bytes:
        """The token ids of ``text`` (UTF-8)."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        if b"<|" in text:  # special tokens such as <|endoftext|> only count as spelled
            text = _WORD.sub(lambda word: word[0] if b"<|" in word[0] else word[0].lower(), text)
        else:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def word_tokens(vocabulary: str) -> WordTokens:
    """One table for all tasks that a worker runs, so that they share the words that it remembers."""
    return WordTokens(vocabulary)


def spread(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window for each of ``sizes``, with window totals as equal as multiway differencing makes them."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    n = len(sizes)
    parent = np.full(2 * n, -1, np.int64)  # of pieces, then of bundles that came to share a window
    made, heap = n, []
    for i, size in enumerate(sizes.tolist()):
        loads, held = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[-1], held[-1] = size, i
        heap.append((-size, i, loads, held))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, loads, held = heapq.heappop(heap)
        _, _, others, theirs = heapq.heappop(heap)
        loads, theirs = loads + others[::-1], theirs[::-1]  # in rising order: the fullest meet the emptiest
        both = np.flatnonzero((held >= 0) & (theirs >= 0))
        bundles = np.arange(made, made + len(both))
        parent[held[both]] = parent[theirs[both]] = bundles
        held = np.maximum(held, theirs)
        held[both] = bundles
        made += len(both)
        order = np.argsort(loads, kind="stable")
        loads, held = loads[order] - loads[order[0]], held[order]
        heapq.heappush(heap, (-int(loads[-1]), i, loads, held))
    window = np.zeros(made, np.int64)
    held = heap[0][3]
    window[held[held >= 0]] = np.flatnonzero(held >= 0)
    for node in range(made - 1, -1, -1):
        if parent[node] >= 0:
            window[node] = window[parent[node]]
    return window[:n]


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each of ``sizes`` (each at most ``capacity``), none over ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = spread(sizes, windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window
        windows += 1


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """The packed windows, one row per piece of a document.

    ``vocabulary`` is the content of a tokenizer file. Every document is its
    token ids followed by ``END``; a NULL or empty text is ``END`` alone.
    Columns: ``doc_id``; ``start`` and ``length`` of the piece among the
    document's ids; ``ids``, 4 little-endian bytes each; ``doc_tokens``, the
    document's number of ids; ``sequence_id``, the window; ``offset``, where in
    the window the piece starts, without gaps. Rows that repeat a document are
    packed as documents of their own. Other columns are not read.
    """
    fields = [("start", "int64"), ("length", "int64"), ("ids", "binary"), ("doc_tokens", "int64"),
              ("sequence_id", "int64"), ("offset", "int64")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, window = word_tokens(vocabulary), TaskContext.get().partitionId() << 40
        end = struct.pack("<I", END)
        open_, held = [], 0

        def out(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type)] + [pa.array(c, t) for c, (_, t) in zip(columns[1:], fields)],
                names=["doc_id", *[name for name, _ in fields]])

        def dealt(pieces: list[tuple]) -> list[tuple]:
            places = fill(np.array([p[2] for p in pieces]), capacity)
            filled, done = [0] * (int(places.max()) + 1), []
            for piece, place in zip(pieces, places.tolist()):
                done.append((*piece, window + place, filled[place]))
                filled[place] += piece[2]
            return done

        id_type = None
        for batch in batches:
            id_type, ready = batch.column(0).type, []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.ids(text.as_py()) + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    size = len(piece) // 4
                    if size == capacity:
                        ready.append((doc_id, start, size, piece, n, window, 0))
                        window += 1
                        continue
                    open_.append((doc_id, start, size, piece, n))
                    held += size
                if held >= BATCH_WINDOWS * capacity:
                    ready.extend(dealt(open_))
                    window, open_, held = ready[-1][5] + len(open_) + 1, [], 0
                if len(ready) > 2000:
                    yield out(ready, id_type)
                    ready = []
            yield out(ready, id_type)
        if open_:
            yield out(dealt(open_), id_type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(run, schema)
