"""Do the risk tiers foresee recalls? Scores as of past dates against the recalls of the year after."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.text import day_first_date, slashed_date, yyyymmdd_date
from recallradar.operators import risk
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)
QUARTERS = tuple(dt.date(year, month, 1) for year in range(2021, 2026) for month in (1, 4, 7, 10))


def _known_at(rows: DataFrame, id_column: str, day: str, cutoffs, name: str) -> DataFrame:
    """Distinct ids per cutoff and vehicle among the rows dated before the cutoff.

    Ids are first counted by the earliest cutoff that knows them, so only those small counts are repeated
    for the cutoffs after it.
    """
    later = F.filter(cutoffs, lambda c: c > F.col("day"))
    return (rows.where(F.col(day).isNotNull()).groupBy(*KEY, id_column).agg(F.min(day).alias("day"))
            .withColumn("later", later).where(F.size("later") > 0)
            .groupBy(*KEY, "later").agg(F.count(F.lit(1)).alias("ids"))
            .select(*KEY, "ids", F.explode("later").alias("cutoff"))
            .groupBy("cutoff", *KEY).agg(F.sum("ids").alias(name)))


def risk_score_backtest(complaints: DataFrame, recalls: DataFrame, cutoffs: Sequence[dt.date] = QUARTERS,
                        scope: scopes.Scope = scopes.SCORING) -> DataFrame:
    """Per cutoff and risk category: vehicles scored so, and how many were recalled within a year.

    At a cutoff only complaints filed and campaigns reported before it are known. Rows without a valid date
    are never used.
    """
    days = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    key = ["cutoff", *KEY]
    filed = F.coalesce(yyyymmdd_date(F.col("ldate")), slashed_date(F.col("ldate")))
    dated = recalls.where(F.col("campno").isNotNull()).select(*KEY, "campno", day_first_date(F.col("rcdate")).alias("reported"))
    known = _known_at(scope.apply(complaints).select(*KEY, "cmplid", filed.alias("filed")), "cmplid", "filed", days,
                      "total_complaints")
    known = known.join(_known_at(dated, "campno", "reported", days, "total_recalls"), key, "left").fillna(0, ["total_recalls"])
    within_a_year = F.filter(days, lambda c: (c <= F.col("reported")) & (F.col("reported") < F.add_months(c, 12)))
    recalled = dated.select(*KEY, F.explode(within_a_year).alias("cutoff")).distinct().withColumn("recalled", F.lit(True))
    return (risk.risk_scores(known, key=key).join(recalled, key, "left").groupBy("cutoff", "risk_category")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.count("recalled").alias("recalled_vehicles"))
            .withColumn("recalled_share", F.col("recalled_vehicles") / F.col("vehicles")))


_MAKES = ", ".join(f"'{make}'" for make in scopes.NON_VEHICLE_MAKES)
RISK_SCORE_BACKTEST_SQL = f"""
WITH q AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-10-01', INTERVAL 3 MONTH)) AS DATE) AS cutoff),
c AS (SELECT *, CAST(CASE WHEN regexp_full_match(ldate, '[0-9]{{8}}') THEN TRY_STRPTIME(ldate, '%Y%m%d')
                          WHEN regexp_full_match(ldate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_STRPTIME(ldate, '%m/%d/%Y')
                     END AS DATE) AS filed FROM cmpl_store),
r AS (SELECT *, CAST(TRY_STRPTIME(rcdate, '%d/%m/%Y') AS DATE) AS reported FROM rcl_store
      WHERE regexp_full_match(rcdate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')),
v AS (SELECT cutoff, maketxt, modeltxt, yeartxt, count(DISTINCT cmplid) AS n FROM q JOIN c ON filed < cutoff
      WHERE yeartxt BETWEEN '2020' AND '2024' AND maketxt NOT IN ({_MAKES})
            AND modeltxt NOT LIKE '%CHILD SEAT%' GROUP BY ALL HAVING n > 50),
s AS (SELECT v.*, (SELECT count(DISTINCT campno) FROM r WHERE r.maketxt = v.maketxt AND r.modeltxt = v.modeltxt
                   AND r.yeartxt = v.yeartxt AND reported < v.cutoff) AS k,
             (SELECT count(*) FROM r WHERE r.maketxt = v.maketxt AND r.modeltxt = v.modeltxt AND r.yeartxt = v.yeartxt
              AND reported >= v.cutoff AND reported < v.cutoff + INTERVAL 1 YEAR) > 0 AS hit FROM v)
SELECT cutoff, CASE WHEN k = 0 AND n > 500 THEN 'CRITICAL' WHEN k = 0 AND n > 200 THEN 'HIGH' WHEN n > 10 * k THEN 'MEDIUM'
                    ELSE 'LOW' END AS risk_category,
       count(*) AS vehicles, count(*) FILTER (hit) AS recalled_vehicles, count(*) FILTER (hit) / count(*) AS recalled_share
FROM s GROUP BY ALL
"""
