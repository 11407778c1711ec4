"""Which systems of a vehicle fail more than elsewhere, and whether recalls help.

A component text names *systems*. Components are separated by a comma without a space after it, and a component's
system is what stands before its first comma or colon: ``STEERING:PUMP,AIR BAGS`` names STEERING and AIR BAGS,
``Engine, HYDRAULIC`` names ENGINE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallradar.functions.text import day_first_date
from recallradar.operators.quality import MERGED_COMPLAINTS_SQL
from recallradar.operators.risk import VEHICLE_RISK_SCORES_SQL
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)
WINDOW_DAYS = 365


def systems_of(texts: Column) -> Column:
    """The distinct systems, upper-case and sorted, that an array of component texts names; nulls name none."""
    components = F.flatten(F.transform(F.coalesce(F.array_compact(texts), F.array().cast("array<string>")),
                                       lambda text: F.split(text, ",(?! )")))
    systems = F.transform(components, lambda c: F.upper(F.btrim(F.regexp_extract(c, "^[^,:]*", 0))))
    return F.array_sort(F.array_distinct(F.filter(systems, lambda s: s != "")))


def component_defect_signals(merged: DataFrame, recalls: DataFrame, scores: DataFrame) -> DataFrame:
    """How often each system of a scored vehicle is complained about, against what its share elsewhere would give.

    ``merged`` holds one row per real complaint (see ``quality.merged_complaints``). A complaint counts once for
    each system it names. ``campaigns`` counts the vehicle's recalls that name the system.
    """
    named = (merged.join(scores.select(*KEY), KEY, "left_semi").select(*KEY, systems_of(F.col("components")).alias("systems"))
             .where(F.size("systems") > 0).groupBy(*KEY, "systems").agg(F.count(F.lit(1)).alias("complaints")))
    # a vehicle names few distinct sets of systems, so all that follows is small
    by_vehicle = named.groupBy(*KEY).agg(F.sum("complaints").alias("of_vehicle"))
    pairs = named.select(*KEY, F.explode("systems").alias("system"), "complaints").groupBy(*KEY, "system").agg(
        F.sum("complaints").alias("complaints"))
    by_system = pairs.groupBy("system").agg(F.sum("complaints").alias("of_system"))
    total = named.agg(F.sum("complaints")).scalar()
    campaigns = (recalls.select(*KEY, "campno", F.explode(systems_of(F.array("compname"))).alias("system"))
                 .groupBy(*KEY, "system").agg(F.count_distinct("campno").alias("campaigns")))
    expected = F.col("of_vehicle").cast("double") * F.col("of_system") / total
    return (pairs.join(by_vehicle, KEY).join(by_system, "system").join(campaigns, [*KEY, "system"], "left")
            .withColumn("expected", expected)
            .select(*KEY, "system", "complaints", "expected", (F.col("complaints") / F.col("expected")).alias("ratio"),
                    F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns")))


def recall_effect(merged: DataFrame, recalls: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Complaints in the ``days`` before and after each dated campaign: about the recalled system, and about others.

    The day of the recall counts on neither side. ``full_year`` tells whether complaints reach to the end of the
    time after it; otherwise that side is cut short.
    """
    campaigns = (recalls.withColumn("recalled_on", day_first_date(F.col("rcdate"))).where("recalled_on is not null")
                 .select("campno", *KEY, "recalled_on", systems_of(F.array("compname")).alias("recalled")))
    # counted by day and set of systems first, so that a much-complained vehicle does not multiply with its campaigns
    daily = (merged.where("filed_date is not null").select(*KEY, "filed_date", systems_of(F.col("components")).alias("systems"))
             .groupBy(*KEY, "filed_date", "systems").agg(F.count(F.lit(1)).alias("complaints")))
    away = F.date_diff("filed_date", "recalled_on")
    near = campaigns.join(daily, KEY).where(F.abs(away).between(1, days))
    same = F.arrays_overlap("systems", "recalled")
    sides = {"same_before": same & (away < 0), "same_after": same & (away > 0), "other_before": ~same & (away < 0),
             "other_after": ~same & (away > 0)}
    counts = near.groupBy("campno").agg(*(F.sum(F.when(side, F.col("complaints")).otherwise(0)).alias(name)
                                          for name, side in sides.items()))
    latest = merged.agg(F.max("filed_date")).scalar()
    return campaigns.join(counts, "campno", "left").select(
        "campno", *KEY, "recalled_on", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sides),
        F.coalesce(latest >= F.date_add("recalled_on", days), F.lit(False)).alias("full_year"))


def _systems_sql(texts: str) -> str:
    """Distinct systems named by a list of texts; a comma before a space is first set aside, as it does not separate."""
    parts = f"flatten(list_transform({texts}, lambda t: string_split(replace(t, ', ', chr(1)), ',')))"
    return (f"list_filter(list_distinct(list_transform({parts}, "
            "lambda p: upper(trim(regexp_extract(p, '^[^,:\\x01]*'), ' ')))), lambda s: s <> '')")


COMPONENT_DEFECT_SIGNALS_SQL = f"""
WITH scores AS ({VEHICLE_RISK_SCORES_SQL}), merged AS ({MERGED_COMPLAINTS_SQL}),
c AS (SELECT agency_no, m.maketxt, m.modeltxt, m.yeartxt, {_systems_sql("components")} AS systems
      FROM merged m SEMI JOIN scores s ON m.maketxt = s.maketxt AND m.modeltxt = s.modeltxt AND m.yeartxt = s.yeartxt),
named AS (SELECT * FROM c WHERE len(systems) > 0),
e AS (SELECT maketxt, modeltxt, yeartxt, UNNEST(systems) AS system FROM named),
r AS (SELECT campno, maketxt, modeltxt, yeartxt, UNNEST({_systems_sql("[COALESCE(compname, '')]")}) AS system FROM rcl_store)
SELECT maketxt, modeltxt, yeartxt, system, complaints, expected, complaints / expected AS ratio,
       (SELECT count(DISTINCT campno) FROM r WHERE r.maketxt = p.maketxt AND r.modeltxt = p.modeltxt
                                               AND r.yeartxt = p.yeartxt AND r.system = p.system) AS campaigns
FROM (SELECT maketxt, modeltxt, yeartxt, system, count(*) AS complaints,
             CAST((SELECT count(*) FROM named n WHERE n.maketxt = e.maketxt AND n.modeltxt = e.modeltxt
                                                  AND n.yeartxt = e.yeartxt) AS DOUBLE)
             * (SELECT count(*) FROM e x WHERE x.system = e.system) / (SELECT count(*) FROM named) AS expected
      FROM e GROUP BY maketxt, modeltxt, yeartxt, system) p
"""

RECALL_EFFECT_SQL = f"""
WITH merged AS ({MERGED_COMPLAINTS_SQL}),
c AS (SELECT maketxt, modeltxt, yeartxt, filed_date, {_systems_sql("components")} AS systems
      FROM merged WHERE filed_date IS NOT NULL),
r AS (SELECT campno, maketxt, modeltxt, yeartxt, {_systems_sql("[COALESCE(compname, '')]")} AS recalled,
             CAST(CASE WHEN regexp_full_match(rcdate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_STRPTIME(rcdate, '%d/%m/%Y') END AS DATE)
             AS recalled_on FROM rcl_store),
n AS (SELECT campno, filed_date - recalled_on AS away, list_has_any(systems, recalled) AS same
      FROM r JOIN c ON r.maketxt = c.maketxt AND r.modeltxt = c.modeltxt AND r.yeartxt = c.yeartxt)
SELECT campno, maketxt, modeltxt, yeartxt, recalled_on,
       (SELECT count(*) FROM n WHERE n.campno = r.campno AND same AND away BETWEEN -365 AND -1) AS same_before,
       (SELECT count(*) FROM n WHERE n.campno = r.campno AND same AND away BETWEEN 1 AND 365) AS same_after,
       (SELECT count(*) FROM n WHERE n.campno = r.campno AND NOT same AND away BETWEEN -365 AND -1) AS other_before,
       (SELECT count(*) FROM n WHERE n.campno = r.campno AND NOT same AND away BETWEEN 1 AND 365) AS other_after,
       (SELECT max(filed_date) FROM c) >= recalled_on + 365 AS full_year
FROM r WHERE recalled_on IS NOT NULL
"""
