"""Removal of lines that several documents have in common, such as menus and license notes.

Every line becomes a row with its document, its position and a 128-bit hash of
the line as it is compared: without white space at its ends, and with A to Z in
lower case. Lines are counted by the documents that have them. The positions of
those to drop go back to their documents, and the other lines are put together
again in their order. Only hashes are grouped, and the counts are combined
before they are shuffled, so a line that very many documents share is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, whole_text

_WHITE = b" \t\n\x0b\x0c\r"


def _long_enough(key: bytes, letters: int) -> bool:
    """Whether ``key`` has so many code points; each takes four bytes at most."""
    return len(key) >= letters and (len(key) >= 4 * letters or len(key.decode("utf-8", "replace")) >= letters)


def line_hashes(docs: DataFrame, letters: int = 10) -> DataFrame:
    """``doc_id, mark, position, line`` of every line whose key has ``letters`` code points or more.

    ``mark`` is a hash of the whole text, which tells apart rows that share an id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, hashes = [], [], []
            for row, text in enumerate(batch.column(2)):
                for position, line in enumerate(text.as_py().split(b"\n")):
                    key = line.strip(_WHITE).lower()
                    if _long_enough(key, letters):
                        rows.append(row)
                        positions.append(position)
                        hashes.append(xxhash.xxh3_128_digest(key))
            taken = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(positions, pa.int32()),
                 pa.array(hashes, pa.binary())], names=["doc_id", "mark", "position", "line"])

    text = whole_text()
    return docs.select("doc_id", F.xxhash64(text).alias("mark"), text.cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, mark long, position int, line binary")


def without_shared_lines(docs: DataFrame, letters: int = 10, least_docs: int = 2) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of every row, ``text`` being what is left.

    A line that ``least_docs`` documents or more have is dropped everywhere but
    in the document with the smallest ``doc_id``, which keeps all its copies.
    Lines whose key is shorter than ``letters`` stay. NULL and empty texts are
    one empty line. Rows that share a ``doc_id`` count as one document, and so
    do all rows without one, which keep a line only if no document with an id
    has it. Other columns are not read. An empty table gives an empty result.
    """
    lines = checkpointed(line_hashes(docs, letters))
    # A struct counts as a value even where the id in it is NULL.
    shared = lines.groupBy("line").agg(
        F.min("doc_id").alias("first"), F.count_distinct(F.struct("doc_id")).alias("holders")
    ).filter(F.col("holders") >= least_docs).select("line", "first")
    dropped = (
        lines.join(shared, "line").filter(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_set("position").alias("dropped"))
    )

    @F.pandas_udf("n_lines long, n_dropped long, text string")
    def rest(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, positions in zip(texts, dropped):
            if positions is None:
                rows.append((text.count("\n") + 1, 0, text))
                continue
            lines = np.array(text.split("\n"), object)
            stays = np.ones(len(lines), bool)
            stays[positions] = False
            rows.append((len(lines), len(positions), "\n".join(lines[stays])))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    text = whole_text()
    return (
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("mark"))
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
        .select("doc_id", rest("text", "dropped").alias("rest")).select("doc_id", "rest.*")
    )
