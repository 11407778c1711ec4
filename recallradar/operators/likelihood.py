"""Which vehicles are likely to receive a recall: a logistic model on complaint patterns.

The model learns from the past: features come from the complaints filed before a cut-off date, five years
before the newest one, and the label says whether a campaign was reported for the vehicle after it. The fitted model
then scores every vehicle on all its complaints. Features are volume (log of complaints), velocity (share
filed in the last year), severity (crash, fire, injury and death rates) and breadth (distinct component
texts). Vehicles are split into training and held-out sets by a hash of the vehicle key, so the split is
stable across runs, and the held-out area under the ROC curve is reported with every scored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.text import day_first_date, slashed_date, yyyymmdd_date
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)
FEATURES = ("log_complaints", "recent_share", "crash_rate", "fire_rate", "injury_rate", "death_rate",
            "log_components")
RECENT = dt.timedelta(days=365)
# How far back the cut-off lies: recalls follow complaints by years, and a year has few of them.
HORIZON = dt.timedelta(days=5 * 365)


def dated_complaints(complaints: DataFrame) -> DataFrame:
    """The complaints in the scoring scope with ``filed``, the date of either stored layout."""
    return scopes.SCORING.apply(complaints).withColumn(
        "filed", F.coalesce(yyyymmdd_date(F.col("ldate")), slashed_date(F.col("ldate"))))


def vehicle_features(dated: DataFrame, until: dt.date) -> DataFrame:
    """Features per vehicle of the given complaints; those filed in the year before ``until`` are recent."""
    per = dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("filed") >= F.lit(until - RECENT)).alias("_recent"),
        F.count_if(F.col("crash") == "Y").alias("_crash"), F.count_if(F.col("fire") == "Y").alias("_fire"),
        F.sum(F.coalesce("injured", F.lit(0))).alias("_inj"), F.sum(F.coalesce("deaths", F.lit(0))).alias("_dead"),
        F.countDistinct("compdesc").alias("_comps"))
    n = F.col("complaints").cast("double")
    return per.select(
        *KEY, "complaints",
        F.log1p(n).alias("log_complaints"), (F.col("_recent") / n).alias("recent_share"),
        (F.col("_crash") / n).alias("crash_rate"), (F.col("_fire") / n).alias("fire_rate"),
        (F.col("_inj") / n).alias("injury_rate"), (F.col("_dead") / n).alias("death_rate"),
        F.log1p(F.col("_comps").cast("double")).alias("log_components"),
        (F.pmod(F.xxhash64(*KEY), F.lit(5)) == 0).alias("held_out"))


def past_examples(dated: DataFrame, recalls: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features as of ``cutoff`` and ``label``: 1 for a vehicle with a campaign reported on that day or later."""
    later = (recalls.where(day_first_date(F.col("rcdate")) >= F.lit(cutoff)).select(*KEY).distinct()
             .withColumn("_has", F.lit(1.0)))
    return (vehicle_features(dated.where(F.col("filed") < F.lit(cutoff)), cutoff).join(later, KEY, "left")
            .withColumn("label", F.coalesce("_has", F.lit(0.0))).drop("_has"))


def recall_likelihood_model(complaints: DataFrame, recalls: DataFrame, max_iter: int = 25) -> DataFrame:
    """Every vehicle with the probability of a recall, whether it has one already, its split and the held-out AUC."""
    dated = dated_complaints(complaints)
    newest = dated.agg(F.max("filed")).first()[0] or dt.date(1970, 1, 1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = vectors.transform(past_examples(dated, recalls, newest - HORIZON)).cache()
    model = LogisticRegression(maxIter=max_iter, regParam=0.01, labelCol="label").fit(past.where(~F.col("held_out")))
    held = model.transform(past.where("held_out"))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    past.unpersist()
    recalled = recalls.where(F.col("campno").isNotNull()).select(*KEY).distinct().withColumn("has_recall", F.lit(True))
    return model.transform(vectors.transform(vehicle_features(dated, newest))).join(recalled, KEY, "left").select(
        *KEY, "complaints", vector_to_array("probability")[1].alias("recall_probability"),
        F.coalesce("has_recall", F.lit(False)).alias("has_recall"), "held_out",
        F.lit(auc).cast("double").alias("held_out_auc"))
