"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm import (
    alignment, exact_dedup, line_dedup, mixing, packing, repeats, secret_scan, simhash, topk, toxicity, url_filter, warc,
)
from panelscope.sources.sinks import checkpointed, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored_half(doc_id: str = "doc_id") -> Column:
    """A condition for about half of the ids, of any type: those of the documents that count as stored already."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document kept for its text; one half is the stored snapshot."""
    docs = _table(spark, folder, "documents")
    return exact_dedup.duplicate_groups(docs, stored_half())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash (hex) and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic; a third of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs.filter(~held_out), labels.filter(~held_out))
    score = toxicity.toxicity(model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of the sources by weights 3, 1 and 2 takes of it."""
    return mixing.words_taken(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into windows of 2048 tokens, each piece with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary(), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest integer inner product for every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.scaled(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


#: What is known of some hosts and paths.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by likeness to URLs that the rules decide."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind and a checksum of the certain ones."""
    found = secret_scan.spans(_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE))
    return found.select("doc_id", *map(of, secret_scan.BASE),
                        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"))


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists each page's capture.

    The archives go to a new folder below the session's checkpoint folder.
    """
    path = f"{work_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), path)
    number = lambda text, pattern: F.regexp_extract(text, pattern, 1).try_cast("long")
    records = checkpointed(warc.read_records(spark, path).drop("payload"))
    return warc.captures(records).select(
        number(F.col("metadata")[0]["fields"], r"page-id: (-?\d+)").alias("page_id"),
        F.col("response.http_length").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(F.col("response.refers_to"), r":(-?\d+)>$").alias("refers_to"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    left = repeats.without_repeats(_table(spark, folder, "documents"), least=100)
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return left.select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines of 10 characters or more that another one had first."""
    left = line_dedup.without_shared_lines(_table(spark, folder, "documents"), letters=10, least_docs=2)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common the links between their tokens are."""
    ranks, model = alignment.tokenizer_files()
    found = alignment.aligned(_table(spark, folder, "documents"), ranks, model).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return alignment.with_link_counts(found, side=len(alignment.PieceTokens(model).pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
