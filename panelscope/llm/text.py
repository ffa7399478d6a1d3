"""Column helpers and row-wise joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.sources.sinks import checkpointed

#: White space that separates words: the space and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def single_spaced(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words in ``text``, as a long."""
    gaps = F.length(F.trim(single_spaced(text)))
    letters = F.length(F.regexp_replace(text, SPACE, ""))
    return F.when(letters == 0, F.lit(0)).otherwise(gaps - letters + 1).cast("long")


def rows_of(docs: DataFrame, chosen: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the one column of ``chosen``; NULL matches NULL."""
    key = chosen.select(F.col(chosen.columns[0]).alias("_chosen_id"))
    return docs.join(key, docs[doc_id].eqNullSafe(key["_chosen_id"]), "left_semi")


def one_row_each(docs: DataFrame, ids: DataFrame, chosen: DataFrame, mark: Column) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` and ``mark`` in ``chosen``; NULL ids match each other.

    ``mark`` tells rows apart that have no id or share one. It is only computed
    if there are such rows in ``ids``, a materialized table with one row per row
    of ``docs``.
    """
    if ids.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows_of(docs, chosen.select("doc_id"))
    key = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("mark").alias("_chosen_mark"))
    marked = docs.withColumn("_mark", mark)
    found = marked.join(
        key, F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_mark") == F.col("_chosen_mark")), "left_semi")
    return found.dropDuplicates(["doc_id", "_mark"]).drop("_mark")


__all__ = ["SPACE", "checkpointed", "one_row_each", "rows_of", "single_spaced", "whole_text", "word_count"]
