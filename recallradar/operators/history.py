"""What the stores and marts held after each weekly run, without rebuilding them run by run.

Stores only grow, so a vehicle's total after a run is a running sum over the runs. Complaints and campaigns
are first counted per run; all that follows works on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.ranking import asc
from recallradar.operators import risk
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)
#: Stands for the run of everything that was stored before the first one.
BEFORE_ALL_RUNS = -(1 << 63)
COMPONENT_ROWS = 50
RECALLED_ROWS = 100


def counts_by_run(stored: DataFrame, added: DataFrame, *group: str) -> DataFrame:
    """``rows`` per run_id and ``group``: those of ``stored`` before all runs, those of ``added`` in their run."""
    rows = stored.select(F.lit(BEFORE_ALL_RUNS).cast("long").alias("run_id"), *group).unionByName(added.select("run_id", *group))
    return rows.groupBy("run_id", *group).agg(F.count(F.lit(1)).alias("rows"))


def totals_after_runs(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of ``runs`` and vehicle of ``counts``: ``total``, the rows stored up to the end of that run."""
    listed = runs.agg(F.collect_set("run_id").alias("runs"))
    every = (counts.select(*KEY).distinct().withColumn("run_id", F.explode(listed.scalar()))
             .withColumns({"rows": F.lit(0).cast("long"), "asked": F.lit(True)}))
    steps = (counts.select(*KEY, "run_id", "rows", F.lit(False).alias("asked")).unionByName(every)
             .groupBy("run_id", *KEY).agg(F.sum("rows").alias("rows"), F.max("asked").alias("asked")))
    so_far = Window.partitionBy(*KEY).orderBy("run_id")
    return steps.withColumn("total", F.sum("rows").over(so_far)).where("asked").select("run_id", *KEY, "total")


def _groups_after_runs(counts: DataFrame, runs: DataFrame, group: str, name: str) -> DataFrame:
    """``name``: how many values of ``group`` (NULL is one) are stored by the end of each run."""
    since = counts.groupBy(group).agg(F.min("run_id").alias("run_id"))
    steps = (since.select("run_id", F.lit(1).alias("n")).unionByName(runs.select("run_id", F.lit(0).alias("n")))
             .groupBy("run_id").agg(F.sum("n").alias("n")))
    return steps.select("run_id", F.sum("n").over(Window.orderBy("run_id")).alias(name))  # one row per run


def mart_run_history(complaints: DataFrame, recalls: DataFrame, runs: DataFrame) -> DataFrame:
    """Row counts of the six weekly marts, and of the four risk tiers, as each run publishes them.

    ``complaints`` holds ``rows`` per run_id, vehicle and component, ``recalls`` per run_id and vehicle, and
    ``runs`` each run_id once.
    """
    scored = scopes.SCORING.apply(complaints).where(F.col("yeartxt").between(*scopes.WEEKLY_SCORE_YEARS))
    by_run = ["run_id", *KEY]
    summary = (totals_after_runs(scored, runs).withColumnRenamed("total", "total_complaints")
               .join(totals_after_runs(recalls, runs).withColumnRenamed("total", "total_recalls"), by_run, "left")
               .fillna(0, ["total_recalls"]))
    tier = F.col("risk_category")
    scores = risk.risk_scores(summary, key=by_run).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("vehicle_risk_scores"),
        *(F.count_if(tier == name).alias(name.lower()) for name in ("CRITICAL", "HIGH", "MEDIUM", "LOW")))

    recent = totals_after_runs(scopes.RECENT_YEARS.apply(complaints), runs).where("total > 0")
    place = Window.partitionBy("run_id", "yeartxt").orderBy(F.desc("total"), *asc("maketxt", "modeltxt"))
    offenders = (recent.withColumn("place", F.row_number().over(place)).where("place <= 10")
                 .groupBy("run_id", "maketxt", "modeltxt").agg(F.count(F.lit(1)).alias("years")).where("years >= 3")
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("repeat_offenders")))
    recalled = (totals_after_runs(scopes.RECENT_YEARS.apply(recalls), runs).where("total > 1")
                .groupBy("run_id").agg(F.least(F.count(F.lit(1)), F.lit(RECALLED_ROWS)).alias("top_recalled_vehicles")))
    components = _groups_after_runs(scopes.COMPONENTS.apply(complaints), runs, "compdesc", "components")
    years = _groups_after_runs(scopes.RECENT_YEARS.apply(complaints), runs, "yeartxt", "yearly_trends")

    out = runs
    for part in (scores, offenders, recalled, components, years):
        out = out.join(part, "run_id", "left")
    shown = F.least("components", F.lit(COMPONENT_ROWS))
    columns = {"vehicle_risk_scores": F.col("vehicle_risk_scores"), "component_analysis": shown,
               "yearly_trends": F.col("yearly_trends"), "top_recalled_vehicles": F.col("top_recalled_vehicles"),
               "repeat_offenders": F.col("repeat_offenders"), "component_cost_impact": shown,
               **{name: F.col(name) for name in ("critical", "high", "medium", "low")}}
    return out.select("run_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in columns.items()))
