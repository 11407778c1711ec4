"""Polling the recall service run by run: whom each run asks, how many tries it takes, and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.ranking import asc
from recallradar.operators import ingest
from recallradar.operators.history import KEY, totals_after_runs
from recallradar.sources.responses import usable_body


def recall_watchlists(complaints: DataFrame, runs: DataFrame, k: int = 20, min_complaints: int = 50) -> DataFrame:
    """The recall watch list of every run: its ``k`` vehicles with most complaints stored by then.

    ``complaints`` holds ``rows`` per run_id and vehicle.
    """
    totals = totals_after_runs(scopes.RECALL_WATCH.apply(complaints), runs).where(F.col("total") > min_complaints)
    order = Window.partitionBy("run_id").orderBy(F.desc("total"), *asc(*KEY))
    return (totals.withColumn("watch_rank", F.row_number().over(order)).where(F.col("watch_rank") <= k)
            .select("run_id", "watch_rank", *KEY))


def lookups(watchlists: DataFrame, tries: DataFrame, attempts: int = 3) -> DataFrame:
    """One row per listed vehicle of a run, shaped like a logged response: the first usable reply among the
    first ``attempts`` tries, or none. ``attempts`` counts the tries made; one without a reply counts too.
    """
    usable = tries.where(usable_body(tries) & F.col("try_no").between(1, attempts))
    reply = (usable.groupBy("run_id", *KEY)
             .agg(F.min(F.struct("try_no", "replied_at", "http_status", "body")).alias("reply")))
    most = watchlists.agg(F.max("watch_rank")).scalar()
    return watchlists.join(reply, ["run_id", *KEY], "left").select(
        (F.col("run_id") * most + F.col("watch_rank")).alias("request_id"), "run_id", F.col("reply.replied_at").alias("requested_at"),
        "watch_rank", *KEY, "reply.http_status", F.coalesce("reply.try_no", F.lit(attempts)).alias("attempts"), "reply.body")


def polling_report(asked: DataFrame, appended: DataFrame, campaign_field: str) -> DataFrame:
    """Per lookup: tries made, whether one succeeded, campaigns returned, and those of ``appended`` it was first to return."""
    records = ingest.normalize_recalls(asked, campaign_field).select("request_id", "campno").distinct()
    returned = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("campaigns"))
    new = (records.groupBy("campno").agg(F.min("request_id").alias("request_id"))
           .join(appended.select("campno"), "campno", "left_semi")
           .groupBy("request_id").agg(F.count(F.lit(1)).alias("appended")))
    return (asked.join(returned, "request_id", "left").join(new, "request_id", "left")
            .select("run_id", "watch_rank", *KEY, F.col("attempts").alias("tries"),
                    F.col("http_status").isNotNull().alias("succeeded"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("campaigns", "appended"))))
