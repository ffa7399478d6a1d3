"""The corpus pipeline: from raw documents to packed training windows.

Toxic documents go first, then exact and near copies. What is left is mixed by
source and packed into windows. Every stage is written as Parquet and read
again by the next one, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelscope.llm.exact_dedup import drop_exact_copies
from panelscope.llm.jobs import stored_half, vocabulary
from panelscope.llm.mixing import mixed_documents
from panelscope.llm.packing import pack
from panelscope.llm.simhash import drop_near_copies
from panelscope.llm.toxicity import drop_toxic
from panelscope.sources.sinks import work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.7 or more, learned from the folder's ``labels``."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.7)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of those with equal texts."""
    return drop_exact_copies(docs, stored_half())


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by SimHash."""
    return drop_near_copies(docs, words=3, bits=3)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or cuts back each source's documents to its target; a document may come twice."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into windows of 2048 tokens, one row per piece."""
    return pack(docs, vocabulary(), capacity=2048)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces.

    Stage results go to a new folder below the session's checkpoint folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for nth, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{nth}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
