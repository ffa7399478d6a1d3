"""Secrets in texts, judged by how widely each one is copied.

Assignments of passwords and tokens, access keys and long hexadecimal strings
are always reported. Other long tokens of letters and digits are candidates:
their hashes are counted over the corpus by distinct repositories and owners. A
token that several owners share, or that is in many repositories of one, is an
example that was copied around; one that a single owner has in few places looks
live and is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, whole_text

#: Kinds in the order of reports, each with its pattern.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "owned": r"[A-Za-z0-9_-]{20,}",
}
BASE = ("assign", "access", "hex")
_WORDS = ("password", "passwd", "secret", "token", "api")


def _found(kind: str, text: Column) -> Column:
    """Every match of ``kind`` as an array of ``kind, value, gap`` (characters since the last match)."""
    pattern = PATTERNS[kind]
    gaps = F.split(text, pattern, -1)
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else None
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.transform(whole, lambda match, i: F.struct(
        F.lit(kind).alias("kind"), F.length(F.get(gaps, i)).alias("gap"), F.length(match).alias("size"),
        (F.get(groups, i) if groups is not None else match).alias("value")))
    # Plain searches are much faster than patterns, and most texts hold no secret.
    likely = {
        "assign": F.exists(F.array(*map(F.lit, _WORDS)), lambda w: F.contains(F.lower(text), w)),
        "access": F.contains(text, F.lit("AKIA")),
    }.get(kind, F.lit(True)) & text.rlike(pattern)
    return F.when(likely, rows)


def spans(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    most_owners: int = 1,
    most_repositories: int = 10,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array in order of start, then kind.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``,
    ``value``, ``repositories``, ``owners`` and ``live``: whether at most
    ``most_owners`` owners have the value, in ``most_repositories`` repositories
    at most. Tokens that match no base pattern are only reported when live. NULL texts count as empty, and NULL owners as
    one owner. Repeated rows give repeated results.
    """
    text = whole_text()
    hits = F.flatten(F.filter(F.array(*[_found(kind, text) for kind in PATTERNS]), lambda x: x.isNotNull()))
    scanned = checkpointed(docs.select(
        "doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        hits.alias("hits"))).withColumn("row", F.monotonically_increasing_id())
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    long_enough = (F.col("kind") != "assign") | (F.length("value") >= 8)
    token_like = (F.col("kind") != "owned") | (F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
    matches = (
        scanned.select("row", "repository", "owner", F.posexplode("hits").alias("nth", "hit"))
        .select("row", "repository", "owner", "nth", "hit.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .filter(long_enough & token_like)
        .withColumn("key", F.sha2("value", 256))
    )
    matches = checkpointed(matches.drop("nth", "gap", "size"))
    spread = (
        matches.select("key", "owner", "repository").distinct()
        .groupBy("key", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("key").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = matches.join(spread, "key").withColumn(
        "live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).filter(
        (F.col("kind") != "owned") | F.col("live"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", order.alias("nth"), "end", "kind", "value", "repositories", "owners", "live"))).alias("spans"))
    nothing = F.array().cast(listed.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", F.coalesce("spans", nothing).alias("spans"))


def written(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
