"""Matching spelling variants of one make and model before counting.

Variants differ by case, spaces, hyphens and punctuation (``TR-150``,
``tr 150``, ``TR150``). Each make and model is reduced to a match key of its
upper-cased letters and digits; every spelling with the same key is one
vehicle, named by its most frequent spelling (ties: the smallest text).
Edit distance is deliberately not used: ``F150`` is as close to ``F250`` as
to ``F-150``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallradar.functions import scopes


def match_key(c: Column) -> Column:
    return F.regexp_replace(F.upper(c), r"[^\p{L}\p{Nd}]", "")


def vehicle_alias_matching(complaints: DataFrame, recalls: DataFrame) -> DataFrame:
    """One row per spelling of (make, model, year): its canonical vehicle and counts under both names."""
    def spellings(df: DataFrame, measure: str) -> DataFrame:
        return (df.where(F.col("maketxt").isNotNull() & F.col("modeltxt").isNotNull())
                .groupBy("maketxt", "modeltxt", "yeartxt").agg(F.count(F.lit(1)).alias(measure)))
    c = spellings(scopes.SCORING.apply(complaints), "complaints")
    r = spellings(recalls, "recalls")
    both = c.join(r, ["maketxt", "modeltxt", "yeartxt"], "full").na.fill(0, ["complaints", "recalls"])
    keyed = both.withColumn("make_key", match_key(F.col("maketxt"))).withColumn("model_key", match_key(F.col("modeltxt")))
    group = ["make_key", "model_key", "yeartxt"]
    # Canonical spelling: most rows first, then the smallest text; one aggregate per match key.
    pick = F.min(F.struct((-(F.col("complaints") + F.col("recalls"))).alias("n"), "maketxt", "modeltxt"))
    canon = (keyed.groupBy(*group)
             .agg(pick.alias("_first"), F.sum("complaints").alias("vehicle_complaints"),
                  F.sum("recalls").alias("vehicle_recalls"), F.count(F.lit(1)).alias("spellings")))
    return keyed.join(canon, group).select(
        "maketxt", "modeltxt", "yeartxt", "make_key", "model_key",
        F.col("_first.maketxt").alias("canonical_make"), F.col("_first.modeltxt").alias("canonical_model"),
        F.col("complaints").cast("long"), F.col("recalls").cast("long"),
        F.col("vehicle_complaints").cast("long"), F.col("vehicle_recalls").cast("long"),
        F.col("spellings").cast("long"))
