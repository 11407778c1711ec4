"""Further views of the stores: single component terms, and how long recalls take to follow complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.text import day_first_date, slashed_date, yyyymmdd_date
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)


def component_terms(complaints: DataFrame, scope: scopes.Scope = scopes.COMPONENTS) -> DataFrame:
    """Complaints per single component term.

    Complaints from the lookup service list their components joined by commas
    ('ENGINE,STEERING'); a comma with a space after it belongs to a name, as in
    'ENGINE, HYDRAULIC'. Each list is split, each term trimmed and upper-cased, and a
    complaint counts once per distinct term it names; the exact-text summary
    counts the whole list as one value instead.
    """
    terms = F.array_distinct(F.filter(F.transform(F.split(F.col("compdesc"), ",(?! )"), lambda t: F.upper(F.trim(t))),
                                      lambda t: t != ""))
    exploded = scope.apply(complaints).select(F.explode(terms).alias("component_term"), "crash", "fire",
                                              "injured", "deaths")
    return (exploded.groupBy("component_term")
            .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(F.col("crash") == "Y").alias("crash_related"),
                 F.count_if(F.col("fire") == "Y").alias("fire_related"), F.sum("injured").alias("total_injuries"),
                 F.sum("deaths").alias("total_deaths"))
            .orderBy(F.col("complaints").desc(), F.col("component_term")))


def recall_response_lag(complaints: DataFrame, recalls: DataFrame, scope: scopes.Scope = scopes.SCORING) -> DataFrame:
    """Per vehicle with a dated complaint and a dated recall: first filing, first recall report, and the days
    between them (negative when the recall came first)."""
    filed = F.coalesce(yyyymmdd_date(F.col("ldate")), slashed_date(F.col("ldate")))
    first_complaint = (scope.apply(complaints).select(*KEY, filed.alias("_d")).where(F.col("_d").isNotNull())
                       .groupBy(*KEY).agg(F.min("_d").alias("first_complaint_filed"),
                                          F.count(F.lit(1)).alias("dated_complaints")))
    reported = day_first_date(F.col("rcdate"))
    first_recall = (recalls.select(*KEY, "campno", reported.alias("_d")).where(F.col("_d").isNotNull())
                    .groupBy(*KEY).agg(F.min("_d").alias("first_recall_report"),
                                       F.countDistinct("campno").alias("campaigns")))
    return (first_complaint.join(first_recall, KEY)
            .select(*KEY, "first_complaint_filed", "first_recall_report",
                    F.datediff("first_recall_report", "first_complaint_filed").alias("lag_days"),
                    F.col("dated_complaints").cast("long"), F.col("campaigns").cast("long")))


COMPONENT_TERMS_SQL = """
WITH t AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(replace(compdesc, ', ', chr(1)), ','),
                                                         lambda x: upper(trim(replace(x, chr(1), ', ')))),
                                          lambda x: x <> ''))) AS component_term, crash, fire, injured, deaths
  FROM cmpl_store
  WHERE yeartxt BETWEEN '2020' AND '2024' AND maketxt NOT IN ('UNKNOWN','FIRESTONE','GOODYEAR'))
SELECT component_term, CAST(COUNT(*) AS BIGINT) AS complaints,
       CAST(COUNT(*) FILTER (WHERE crash = 'Y') AS BIGINT) AS crash_related,
       CAST(COUNT(*) FILTER (WHERE fire = 'Y') AS BIGINT) AS fire_related,
       CAST(SUM(injured) AS BIGINT) AS total_injuries, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM t GROUP BY component_term ORDER BY complaints DESC, component_term
"""

RECALL_RESPONSE_LAG_SQL = """
WITH c AS (
  SELECT maketxt, modeltxt, yeartxt,
         CAST(CASE WHEN regexp_full_match(ldate, '[0-9]{8}') THEN TRY_STRPTIME(ldate, '%Y%m%d')
                   WHEN regexp_full_match(ldate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(ldate, '%m/%d/%Y')
              END AS DATE) AS d
  FROM cmpl_store
  WHERE yeartxt BETWEEN '2010' AND '2025' AND maketxt NOT IN ('UNKNOWN','FIRESTONE','GOODYEAR','MICHELIN')
    AND modeltxt NOT LIKE '%CHILD SEAT%'),
fc AS (SELECT maketxt, modeltxt, yeartxt, MIN(d) AS first_complaint_filed, COUNT(*) AS dated_complaints
       FROM c WHERE d IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT maketxt, modeltxt, yeartxt, campno,
             CAST(CASE WHEN regexp_full_match(rcdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN TRY_STRPTIME(rcdate, '%d/%m/%Y') END AS DATE) AS d FROM rcl_store),
fr AS (SELECT maketxt, modeltxt, yeartxt, MIN(d) AS first_recall_report, COUNT(DISTINCT campno) AS campaigns
       FROM r WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT fc.maketxt, fc.modeltxt, fc.yeartxt, first_complaint_filed, first_recall_report,
       CAST(date_diff('day', first_complaint_filed, first_recall_report) AS INTEGER) AS lag_days,
       CAST(dated_complaints AS BIGINT) AS dated_complaints, CAST(campaigns AS BIGINT) AS campaigns
FROM fc JOIN fr ON fc.maketxt = fr.maketxt AND fc.modeltxt = fr.modeltxt AND fc.yeartxt = fr.yeartxt
"""
