"""Toxicity scores by non-negative positive-unlabelled learning.

The classifiers learn from confirmed toxic documents and from unlabelled text,
in which toxic documents occur at the class prior. The risk of calling an
unlabelled document toxic is corrected by the prior's share of toxic ones and
kept from going below zero, which is where such learners start to overfit.

A word counts once a document, by itself and by its first letters, so that
inflected and invented forms of a stem share a weight. Most weights are driven
to zero. A document's score is then the same however much harmless text
surrounds its toxic words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, whole_text

#: Hashed features.
WIDTH = 1 << 18
#: Words whose weight a scoring task remembers before it starts afresh.
REMEMBERED = 300_000
_EDGES = " .,;:!?\"'()[]{}<>|*_-#"


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its first 4, 5 and 6 letters."""
    word = word.strip(_EDGES).lower()
    if len(word) < 3:
        return []
    return [zlib.crc32(f"{k}{word[:k]}".encode()) % WIDTH for k in (4, 5, 6) if len(word) > k] + [
        zlib.crc32(f"={word}".encode()) % WIDTH]


@dataclass(frozen=True)
class Model:
    """A linear classifier; ``weights`` has one entry per hashed feature."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance of each text to be toxic, 0 to 1."""
        telling = {int(i): float(self.weights[i]) for i in np.flatnonzero(self.weights)}
        known: dict[str, float] = {}
        out = []
        for text in texts:
            words = set((text or "").split())
            new = words.difference(known)
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, words
            for word in new:
                known[word] = sum(telling.get(f, 0.0) for f in word_features(word)) if len(word) > 2 else 0.0
            out.append(self.bias + sum(map(known.__getitem__, words)))
        return 1 / (1 + np.exp(-np.clip(np.array(out, float), -50, 50)))


def _telling(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """For each feature, whether toxic texts have it far more often than chance allows.

    The rate among harmless texts is that of the unlabelled ones less the share
    of the toxic ones among them. Six standard errors keep rare harmless words
    out, of which some always gather in a small toxic sample.
    """
    n = [max(1, int((~toxic).sum())), max(1, int(toxic.sum()))]
    have = []
    for kind in (False, True):
        of = toxic[doc] == kind
        pairs = np.unique(doc[of].astype(np.int64) * WIDTH + feature[of])
        have.append(np.bincount(pairs % WIDTH, minlength=WIDTH))
    among_toxic = have[1] / n[1]
    harmless = np.maximum((have[0] + 1) / (n[0] + 1) - prior * among_toxic, 1 / (n[0] + 1)) / (1 - prior)
    error = np.sqrt(np.minimum(harmless, 0.5) / n[1])
    return (have[1] > 1) & (among_toxic - harmless > 6 * error)


def fit(texts: list[str], toxic: np.ndarray, prior: float, steps: int = 150, rate: float = 0.1,
        sparsity: float = 2e-3) -> Model:
    """A classifier from toxic texts (``toxic`` true) and unlabelled ones, by the non-negative risk."""
    seen: dict[str, bytes] = {}
    rows = []
    for text in texts:
        words = set((text or "").split())
        for word in words.difference(seen):
            seen[word] = np.array(word_features(word), np.int32).tobytes()
        rows.append(np.frombuffer(b"".join(map(seen.__getitem__, words)), np.int32))
    del seen
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([*rows, np.zeros(0, np.int32)])
    useful = _telling(doc, feature, toxic, prior)
    doc, feature = doc[useful[feature]], feature[useful[feature]]
    n_toxic, n_open = max(1, toxic.sum()), max(1, (~toxic).sum())
    weights, bias = np.zeros(WIDTH), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)
    for step in range(1, steps + 1):
        f = bias + np.bincount(doc, weights[feature], minlength=len(rows))
        p = 1 / (1 + np.exp(-np.clip(f, -50, 50)))
        cost = np.logaddexp(0, f)  # of calling a text harmless-labelled but scored f
        open_risk = cost[~toxic].sum() / n_open - prior * cost[toxic].sum() / n_toxic
        to_harmless = np.where(toxic, -prior * p / n_toxic, p / n_open)
        slope = to_harmless + np.where(toxic, prior * (p - 1) / n_toxic, 0) if open_risk >= 0 else -to_harmless
        g = np.append(np.bincount(feature, slope[doc], minlength=WIDTH), slope.sum())
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-4)
        bias -= move[-1]
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity * 10, 0)
    return Model(weights.astype(np.float32), float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 8_000,
    unlabelled_per_toxic: float = 6.0,
    per_classifier: int = 1_000,
) -> Model:
    """Classifiers trained side by side on parts of the sample, averaged into one.

    ``labels`` holds ``doc_id, toxic`` rows to learn from. About ``max_toxic``
    of the documents labelled 1 are used, and about ``unlabelled_per_toxic``
    times as many of all documents (2,000 at least), as unlabelled text. The prior is the toxic
    share of the labels. Each classifier gets about ``per_classifier`` toxic
    texts. Without a toxic label or any text, every score is 0.
    """
    marks = checkpointed(labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
                         .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    n, n_toxic = marks.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_toxic:
        return Model(np.zeros(WIDTH, np.float32), -50.0)
    prior = min(0.9, max(0.001, n_toxic / n))
    draw = lambda most, of: F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_003)) < int(
        1_000_003 * min(1.0, most / max(of, 1))) + 1
    toxic = marks.filter("toxic").filter(draw(max_toxic, n_toxic)).select(F.col("doc_id").alias("_id"))
    parts = max(1, round(min(n_toxic, max_toxic) / per_classifier))
    texts = docs.select("doc_id", whole_text().alias("text"))
    # The chosen ids are at most about max_toxic, so every task can hold them.
    confirmed = texts.join(F.broadcast(toxic), F.col("doc_id") == F.col("_id")).select(
        "doc_id", "text", F.lit(True).alias("toxic"))
    unlabelled = texts.filter(draw(max(2000.0, unlabelled_per_toxic * min(n_toxic, max_toxic)), docs.count())).select("doc_id", "text", F.lit(False).alias("toxic"))

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that a rerun sums in the same order.
        rows = rows.sort_values(["toxic", "doc_id", "text"])
        model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(bool), prior)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts))
    fitted = confirmed.unionByName(unlabelled).groupBy(part.alias("part")).applyInPandas(
        one, "weights binary, bias double").toPandas()
    if fitted.empty:
        return Model(np.zeros(WIDTH, np.float32), -50.0)
    order = fitted.sort_values(["bias"])
    return Model(np.mean([np.frombuffer(w, np.float32) for w in order["weights"]], axis=0), float(order["bias"].mean()))


def toxicity(model: Model, text: Column) -> Column:
    """The chance of ``text`` to be toxic; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, learned from ``labels``."""
    return docs.filter(toxicity(train(docs, labels), F.col("text")) < threshold)
