"""URL verdicts: written rules first, then a classifier that carries them on.

A rule names a host and the start of a path, and holds for all subdomains. URLs
that no rule fits are judged by logistic regression on hashed character
n-grams of host and path, learned from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path of a rule, and its verdict.
Rule = tuple[str, str, str]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its A-Z lower-cased, and the path; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or NULL."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """``urls`` with ``_grams``: the n-grams of 3 and 4 characters of host and path, told apart."""
    def of(part: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{part}:"), F.substring(text, i, F.lit(n))))

    return urls.withColumn("_grams", F.concat(*[of(p, n) for p in ("host", "path") for n in (3, 4)]))


def train(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """A classifier from a small table of ``host, path, blocked``; None unless both labels occur."""
    rows = labelled.filter("blocked IS NOT NULL").withColumn("label", F.col("blocked").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_blocked",
                                 rawPredictionCol="_raw", probabilityCol="_chance", regParam=0.001, maxIter=30)
    ready = hashing.transform(_grams(rows)).select("label", "_features").coalesce(4)
    return PipelineModel([hashing, learner.fit(ready)])


def judge(pages: DataFrame, rules: Sequence[Rule], max_labelled: int = 20_000) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row.

    ``verdict`` is ``allow`` or ``block``. The URLs that a rule decides are the
    labelled table: about ``max_labelled`` of the distinct ones, chosen by
    hash. Where they don't show both verdicts, other URLs are allowed. A NULL
    URL, or one without ``://``, has empty host and path and is judged by them.
    Repeated rows give repeated results. Other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = urls.filter("_fit IS NOT NULL").select("host", "path", (F.col("_fit.verdict") == "block").alias("blocked"))
    share = min(1.0, max_labelled / max(1, decided.count()))
    chosen = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_003)) < int(share * 1_000_003) + 1
    model = train(decided.filter(chosen).distinct())
    if model is None:
        judged = urls.withColumn("_blocked", F.lit(0.0))
    else:
        judged = model.transform(_grams(urls))
    other = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_fit.rule").alias("rule"),
                         F.coalesce("_fit.verdict", other).alias("verdict"))
