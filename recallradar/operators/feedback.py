"""The weekly feedback loop and the changes it causes in the scores.

Each run polls the 50 weekly-scored vehicles with most complaints and stores
what comes back, so the next run's list depends on this run's results. The
loop still needs no run-by-run iteration:

* Only polled vehicles gain complaints (new complaints carry the requested
  vehicle), and a polled vehicle's count only grows. A vehicle on the list
  therefore never drops off it, and one off the list never gains. The list's
  members are the first list's members in every run; only their order and
  counts change.
* A complaint number is stored by the first run, in run order, that polls a
  vehicle returning it. Over the responses of listed vehicles that is the
  ordinary first-record-per-id rule of the ingest.

So the replay is one ingest over the listed vehicles' responses, a running
sum per vehicle over runs (at most one row per run and vehicle), and a
per-run ranking of at most 50 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.ranking import asc
from recallradar.functions.text import ratio
from recallradar.operators import ingest, risk
from recallradar.schemas import VEHICLE_KEY
from recallradar.sources.responses import distinct_requests

KEY = list(VEHICLE_KEY)


def watchlist_feedback_replay(responses: DataFrame, complaints: DataFrame, recalls: DataFrame,
                              k: int = 50) -> DataFrame:
    """One row per run and listed vehicle: its list position and count before the run, whether the run
    polled it successfully, and how many complaints its responses added."""
    scores = risk.risk_scores(risk.vehicle_risk_summary(complaints, recalls))
    listed = risk.complaint_watchlist(scores, k).select(*KEY, F.col("total_complaints").alias("_base"))
    requests = distinct_requests(responses).join(F.broadcast(listed.select(*KEY)), KEY, "left_semi")
    polled = (requests.where(F.coalesce(F.col("http_status") == 200, F.lit(False)))
              .select("run_id", *KEY).distinct().withColumn("polled", F.lit(True)))
    added = (ingest.new_api_complaints(requests, complaints)
             .groupBy("run_id", *KEY).agg(F.count(F.lit(1)).alias("appended")))
    run_ids = distinct_requests(responses).agg(F.array_sort(F.collect_set("run_id")).alias("r")).select("r")
    grid = listed.withColumn("run_id", F.explode(run_ids.scalar()))
    before = Window.partitionBy(*KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = (grid.join(added, ["run_id", *KEY], "left").join(polled, ["run_id", *KEY], "left")
            .withColumn("appended", F.coalesce("appended", F.lit(0)).cast("long"))
            .withColumn("total_complaints",
                        (F.col("_base") + F.coalesce(F.sum("appended").over(before), F.lit(0))).cast("long")))
    rank = Window.partitionBy("run_id").orderBy(F.col("total_complaints").desc(), *asc(*VEHICLE_KEY))
    return rows.select("run_id", F.row_number().over(rank).cast("int").alias("watch_rank"), *KEY,
                       "total_complaints", F.coalesce("polled", F.lit(False)).alias("polled"), "appended")


TIER_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def _tier(c: Column, r: Column, year: Column) -> Column:
    scored = F.coalesce(year.between(*scopes.WEEKLY_SCORE_YEARS), F.lit(False)) & (c > 50)
    tier = (F.when((r == 0) & (c > 500), "CRITICAL").when((r == 0) & (c > 200), "HIGH")
            .when(c > 10 * r, "MEDIUM").otherwise("LOW"))
    return F.when(scored, tier)


def _tier_rank(t: Column) -> Column:
    out = F.lit(0)
    for name, n in TIER_RANK.items():
        out = F.when(t == name, n).otherwise(out)
    return out


def score_change_alerts(complaints: DataFrame, recalls: DataFrame, responses: DataFrame,
                        new_complaints: int = 50, ratio_rise: float = 20.0) -> DataFrame:
    """Vehicles whose weekly score changes meaningfully in a run of ingested responses.

    Reasons: ``NEW_COMPLAINTS`` (a zero-recall vehicle gains 50 or more), ``RATIO_UP`` (complaints per
    recall rise by 20 or more) and ``TIER_UP`` (the tier rises, or a vehicle enters at HIGH or CRITICAL).
    """
    added = (scopes.SCORING.apply(ingest.new_api_complaints(responses, complaints))
             .groupBy("run_id", *KEY).agg(F.count(F.lit(1)).alias("added")))
    base = scopes.SCORING.apply(complaints).groupBy(*KEY).agg(F.countDistinct("cmplid").alias("_base"))
    rc = recalls.where(F.col("campno").isNotNull()).groupBy(*KEY).agg(F.countDistinct("campno").alias("total_recalls"))
    before = Window.partitionBy(*KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = (added.join(base, KEY, "left").join(rc, KEY, "left")
            .withColumn("total_recalls", F.coalesce("total_recalls", F.lit(0)).cast("long"))
            .withColumn("complaints_before", (F.coalesce("_base", F.lit(0))
                                              + F.coalesce(F.sum("added").over(before), F.lit(0))).cast("long"))
            .withColumn("complaints_after", (F.col("complaints_before") + F.col("added")).cast("long")))
    c0, c1, r, y = F.col("complaints_before"), F.col("complaints_after"), F.col("total_recalls"), F.col("yeartxt")
    rows = rows.select("run_id", *KEY, "complaints_before", "complaints_after", "total_recalls",
                       ratio(c0, r).alias("ratio_before"), ratio(c1, r).alias("ratio_after"),
                       _tier(c0, r, y).alias("tier_before"), _tier(c1, r, y).alias("tier_after"))
    t0, t1 = _tier_rank(F.col("tier_before")), _tier_rank(F.col("tier_after"))
    reasons = F.array_compact(F.array(
        F.when(F.col("tier_after").isNotNull() & (r == 0) & (c1 - c0 >= new_complaints), F.lit("NEW_COMPLAINTS")),
        F.when(F.col("tier_before").isNotNull() & (r > 0)
               & (F.col("ratio_after") - F.col("ratio_before") >= ratio_rise), F.lit("RATIO_UP")),
        F.when(((t0 > 0) & (t1 > t0)) | ((t0 == 0) & (t1 >= 3)), F.lit("TIER_UP"))))
    return rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)
