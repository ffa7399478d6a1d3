"""The chance that a booking ends as a no-show, learned from settled bookings.

A logistic regression weighs what is known when a booking is made: its type, its
hour and weekday, and how often the patient and the provider had no-shows
before. Those shares are drawn to the overall share while bookings are few, so
that a new patient counts as an average one. A booking is only described by
weeks before its own, in learning as in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.functions import week_ending
from panelscope.plans.weekly_ops import NO_SHOW, bookings_current
from panelscope.sources.sinks import checkpointed

START = "booking_start_date_utc"
#: Bookings are scored from this many days before the latest start on.
SCORED_DAYS = 28
#: Whose past counts, and after how many bookings it weighs as much as the overall share.
PAST = {"subscriber_id": 20, "doctor_id": 50}
_AS_OF, _MISSED = "_as_of", "_missed"


def scoring_start(current: DataFrame) -> Column:
    """The time after which bookings are scored and up to which they are learned from."""
    return current.agg(F.max(START)).scalar() - F.make_dt_interval(F.lit(SCORED_DAYS))


def settled(current: DataFrame) -> DataFrame:
    """Bookings with an outcome: a status that is neither missing nor ``scheduled``."""
    return current.where(F.col("status") != "scheduled")


def _past(learned: DataFrame, key: str) -> DataFrame:
    """Bookings and no-shows per ``key`` before each week with bookings, and in all under the week NULL."""
    weekly = learned.groupBy(key, week_ending(START).alias(_AS_OF)).agg(
        F.count("*").alias("seen"), F.count_if(_MISSED).alias("missed"))
    before = Window.partitionBy(key).orderBy(_AS_OF).rowsBetween(Window.unboundedPreceding, -1)
    earlier = weekly.select(key, _AS_OF, *(F.sum(c).over(before).alias(c) for c in ("seen", "missed")))
    total = weekly.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("seen", "missed")))
    return earlier.unionByName(total.withColumn(_AS_OF, F.lit(None).cast("date")))


def _described(bookings: DataFrame, past: dict[str, DataFrame], rate: float) -> DataFrame:
    """``bookings`` with their features; ``_as_of`` names the week that ends what is known, NULL for all."""
    rows = bookings.withColumns({
        "weekday": F.dayofweek(START).cast("string"), "hour": F.hour(START).cast("string"),
        "sequence": F.col("booking_sequence_type"), "type": F.col("doctor_type")})
    for key, weight in PAST.items():
        known = past[key].select(F.col(key).alias("_key"), F.col(_AS_OF).alias("_week"), "seen", "missed")
        rows = rows.join(known, (F.col(key) == F.col("_key")) & F.col(_AS_OF).eqNullSafe(F.col("_week")), "left")
        seen, missed = (F.coalesce(c, F.lit(0)) for c in ("seen", "missed"))
        # Relative to the overall share, so that the regression starts from an average booking at 0.
        rows = rows.withColumn(f"past_{key}", (missed + weight * rate) / (seen + weight) - rate).drop("_key", "_week", "seen", "missed")
    return rows


@dataclass
class NoShowModel:
    """A fitted classifier with the pasts of patients and providers that it needs to score new bookings."""

    rate: float
    past: dict[str, DataFrame]
    classifier: PipelineModel | None

    def score(self, bookings: DataFrame) -> DataFrame:
        """``bookings`` with ``no_show_probability``; they must be later than those learned from."""
        if self.classifier is None:
            return bookings.withColumn("no_show_probability", F.lit(self.rate))
        totals = {key: past.where(F.col(_AS_OF).isNull()) for key, past in self.past.items()}
        rows = _described(bookings.withColumn(_AS_OF, F.lit(None).cast("date")), totals, self.rate)
        chance = vector_to_array("probability")[1].alias("no_show_probability")
        return self.classifier.transform(rows).select(*bookings.columns, chance)

    def save(self, path: str) -> None:
        """Store the model in the new folder ``path``, on any store that Spark reaches."""
        spark = next(iter(self.past.values())).sparkSession
        for key, past in self.past.items():
            past.write.parquet(f"{path}/past_{key}")
        if self.classifier is not None:
            self.classifier.save(f"{path}/classifier")
        # Written last: a folder without it holds no whole model.
        spark.createDataFrame([(self.rate, self.classifier is not None)], "rate double, fitted boolean").write.parquet(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> NoShowModel:
        """The model that :meth:`save` stored at ``path``."""
        rate, fitted = spark.read.parquet(f"{path}/model").first()
        past = {key: spark.read.parquet(f"{path}/past_{key}") for key in PAST}
        return NoShowModel(rate, past, PipelineModel.load(f"{path}/classifier") if fitted else None)


def fit_no_show_model(current: DataFrame) -> NoShowModel:
    """Learn from the settled ones of ``current`` that start up to :func:`scoring_start`.

    ``current`` holds one row per booking. If all learned bookings ended alike,
    every booking gets their share of no-shows, and one half if there are none.
    """
    learned = checkpointed(settled(current).where(F.col(START) <= scoring_start(current)).select(
        START, "doctor_id", "doctor_type", "booking_sequence_type", "subscriber_id", (F.col("status") == NO_SHOW).alias(_MISSED)))
    seen, missed = learned.agg(F.count("*"), F.count_if(_MISSED)).first()
    rate = missed / seen if seen else 0.5
    past = {key: checkpointed(_past(learned, key)) for key in PAST}
    if missed in (0, seen):
        return NoShowModel(rate, past, None)
    rows = _described(learned.withColumn(_AS_OF, week_ending(START)), past, rate).withColumn("label", F.col(_MISSED).cast("double"))
    inputs = ["type", "sequence", "weekday", "hour", *(f"past_{key}" for key in PAST)]
    steps = [FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=1 << 10),
             LogisticRegression(regParam=0.01, maxIter=50)]
    return NoShowModel(rate, past, Pipeline(stages=steps).fit(checkpointed(rows.select("label", *inputs))))


def no_show_risk(current: DataFrame, model: NoShowModel) -> DataFrame:
    """Every booking that starts after :func:`scoring_start` with its chance of a no-show, whatever its status."""
    scored = model.score(current.where(F.col(START) > scoring_start(current)))
    return scored.select("booking_id", START, "doctor_id", "doctor_type", "subscriber_id", "no_show_probability")
