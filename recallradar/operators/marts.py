"""Summary tables ("marts") over the complaint and recall stores.

All are grouped aggregates with map-side partial aggregation, so a very hot
component or vehicle is pre-counted in every task before the shuffle. Top-k
cuts are bounded ``TakeOrderedAndProject``s; the per-year top ten uses a
window whose group limit Spark applies before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.functions.ranking import asc, top_k
from recallradar.functions.text import dollars, yyyymmdd_date
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)


def _measures(count: str, crash: str, fire: str | None, injuries: str, deaths: str | None) -> list:
    cols = [F.count(F.lit(1)).alias(count), F.count_if(F.col("crash") == "Y").alias(crash)]
    if fire:
        cols.append(F.count_if(F.col("fire") == "Y").alias(fire))
    cols.append(F.sum("injured").alias(injuries))
    if deaths:
        cols.append(F.sum("deaths").alias(deaths))
    return cols


def component_analysis(complaints: DataFrame, scope: scopes.Scope = scopes.COMPONENTS, k: int = 50) -> DataFrame:
    """Complaints, crashes, fires, injuries and deaths per exact component text; top ``k`` by complaints."""
    agg = (scope.apply(complaints).groupBy("compdesc")
           .agg(*_measures("total_complaints", "crash_related", "fire_related", "total_injuries", "total_deaths")))
    return top_components(agg, k)


def top_components(per_component: DataFrame, k: int = 50) -> DataFrame:
    """The first ``k`` component rows by complaints (ties: component text ascending, NULL last)."""
    cols = ["compdesc", "total_complaints", "crash_related", "fire_related", "total_injuries", "total_deaths"]
    return top_k(per_component.select(*[F.col(c).cast("long") if c != "compdesc" else F.col(c) for c in cols]),
                 [F.col("total_complaints").desc(), *asc("compdesc")], k)


def yearly_trends(complaints: DataFrame, scope: scopes.Scope = scopes.RECENT_YEARS) -> DataFrame:
    """The same measures per model year, ascending."""
    return (scope.apply(complaints).groupBy(F.col("yeartxt").alias("year"))
            .agg(*_measures("total_complaints", "crashes", "fires", "injuries", "deaths"))
            .orderBy("year"))


def complaint_trends(complaints: DataFrame, scope: scopes.Scope = scopes.TRENDS) -> DataFrame:
    """Rows per vehicle and calendar quarter of an eight-digit filing date, newest first."""
    dated = scope.apply(complaints).withColumn("_filed", yyyymmdd_date(F.col("ldate"))).where(F.col("_filed").isNotNull())
    return (dated.groupBy(*KEY, F.year("_filed").alias("complaint_year"),
                          F.quarter("_filed").alias("complaint_quarter"))
            .agg(F.count(F.lit(1)).alias("complaint_count"))
            .orderBy(F.col("complaint_year").desc(), F.col("complaint_quarter").desc(), *asc(*VEHICLE_KEY)))


def top_recalled_vehicles(recalls: DataFrame, scope: scopes.Scope = scopes.RECENT_YEARS,
                          k: int = 100, more_than: int = 1) -> DataFrame:
    """Recall rows and units affected per vehicle, having more than one recall; top ``k``."""
    agg = (scope.apply(recalls).groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("recall_count"), F.sum("potaff").alias("total_units_affected"))
           .where(F.col("recall_count") > more_than))
    return top_k(agg, [F.col("recall_count").desc(), *asc(*VEHICLE_KEY)], k)


@dataclass(frozen=True)
class CostWeights:
    """Dollar cost per complaint, per crash and per injury (fires and deaths carry none)."""
    per_complaint: int = 5000
    per_crash: int = 50000
    per_injury: int = 100000


def _costs(complaints: DataFrame, scope: scopes.Scope, weights: CostWeights, reduction: str) -> DataFrame:
    agg = (scope.apply(complaints).groupBy("compdesc")
           .agg(*_measures("total_complaints", "crash_count", None, "total_injuries", None)))
    return _with_costs(agg, weights, reduction)


def _with_costs(agg: DataFrame, weights: CostWeights, reduction: str) -> DataFrame:
    agg = agg.select("compdesc", *[F.col(c).cast("long") for c in ("total_complaints", "crash_count",
                                                                   "total_injuries")])
    cost = (F.col("total_complaints") * weights.per_complaint + F.col("crash_count") * weights.per_crash
            + F.col("total_injuries") * weights.per_injury)
    savings = F.round(F.col("estimated_cost").cast("decimal(38,0)") * F.lit(Decimal(reduction)), 0).cast("long")
    return agg.withColumn("estimated_cost", cost.cast("long")).withColumn("savings_if_reduced_10pct", savings)


def cost_order() -> list:
    return [F.col("estimated_cost").desc_nulls_first(), *asc("compdesc")]


def component_cost_impact(complaints: DataFrame, scope: scopes.Scope = scopes.COMPONENTS,
                          weights: CostWeights = CostWeights(), reduction: str = "0.10", k: int = 50) -> DataFrame:
    """Estimated cost per component and the saving from a ``reduction``; top ``k`` by cost, NULL first."""
    return top_k(_costs(complaints, scope, weights, reduction), cost_order(), k).select(
        "compdesc", "total_complaints", "crash_count", "total_injuries", "estimated_cost",
        "savings_if_reduced_10pct")


def cost_impact_from(per_component: DataFrame, weights: CostWeights = CostWeights(), reduction: str = "0.10",
                     k: int = 50) -> DataFrame:
    """Cost impact from per-component totals (total_complaints, crash_count, total_injuries)."""
    return top_k(_with_costs(per_component, weights, reduction), cost_order(), k).select(
        "compdesc", "total_complaints", "crash_count", "total_injuries", "estimated_cost",
        "savings_if_reduced_10pct")


def component_cost_report(complaints: DataFrame, scope: scopes.Scope = scopes.COST_REPORT,
                          weights: CostWeights = CostWeights(), reduction: str = "0.10", k: int = 10) -> DataFrame:
    """The top ``k`` components by cost with cost and savings printed as dollar amounts."""
    rows = top_k(_costs(complaints, scope, weights, reduction), cost_order(), k)
    return rows.select("compdesc", "total_complaints", "crash_count", "total_injuries",
                       dollars(F.col("estimated_cost")).alias("total_cost"),
                       dollars(F.col("savings_if_reduced_10pct")).alias("savings_if_reduced_10pct"))


def yearly_rankings(complaints: DataFrame, scope: scopes.Scope = scopes.RECENT_YEARS, top_n: int = 10) -> DataFrame:
    """The ``top_n`` vehicles by complaints within each model year (ties: make, model ascending)."""
    counts = scope.apply(complaints).groupBy(*KEY).agg(F.count(F.lit(1)).alias("complaints"))
    return rank_vehicles_in_year(counts, top_n)


def rank_vehicles_in_year(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Number vehicles within each model year by complaints; keep the first ``top_n``."""
    w = Window.partitionBy("yeartxt").orderBy(F.col("complaints").desc(), *asc("maketxt", "modeltxt"))
    return (counts.withColumn("rank_in_year", F.row_number().over(w).cast("int"))
            .where(F.col("rank_in_year") <= top_n))


def repeat_offenders(rankings: DataFrame, min_years: int = 3, sep: str = ",") -> DataFrame:
    """Make and model pairs ranked in at least ``min_years`` model years, summed over those years."""
    return (rankings.groupBy("maketxt", "modeltxt")
            .agg(F.countDistinct("yeartxt").alias("years_in_top10"),
                 F.sum("complaints").alias("total_complaints"),
                 F.array_join(F.array_sort(F.collect_set("yeartxt")), sep).alias("problem_years"))
            .where(F.col("years_in_top10") >= min_years)
            .orderBy(F.col("years_in_top10").desc(), F.col("total_complaints").desc(), *asc("maketxt", "modeltxt")))


def component_pareto(components: DataFrame, k: int = 20) -> DataFrame:
    """Cumulative share of complaints over the first ``k`` components; the last row is 100."""
    order = [F.col("total_complaints").desc(), *asc("compdesc")]
    first = top_k(components, order, k, "rank")
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    return first.select(
        "rank", F.col("compdesc").alias("component"), "total_complaints", "crash_related", "fire_related",
        "total_injuries",
        (F.lit(100.0) * F.sum("total_complaints").over(running) / F.sum("total_complaints").over(whole))
        .alias("cumulative_pct")).orderBy("rank")


# Column names the dashboard shows instead of the stored ones.
DASHBOARD_NAMES = {"maketxt": "make", "modeltxt": "model", "yeartxt": "year", "compdesc": "component"}


def mart_view(mart: DataFrame, order: list, k: int | None = None, position: str | None = "rank") -> DataFrame:
    """An ordered dashboard read of a mart: optionally the first ``k`` rows, numbered from 1, with the
    dashboard's column names. Without ``k`` the order is kept but no position is added."""
    rows = top_k(mart, order, k, position) if k is not None else mart.orderBy(*order)
    cols = ([F.col(position)] if k is not None and position else []) + [
        F.col(c).alias(DASHBOARD_NAMES.get(c, c)) for c in mart.columns]
    out = rows.select(*cols)
    return out.orderBy(position) if k is not None and position else out


def dashboard_cost_leaders(cost: DataFrame, k: int = 15) -> DataFrame:
    return mart_view(cost, cost_order(), k)


def dashboard_top_recalled(top_recalled: DataFrame, k: int = 20) -> DataFrame:
    return mart_view(top_recalled, [F.col("recall_count").desc(), *asc(*VEHICLE_KEY)], k)


def _component_sql(years: tuple[str, str], makes: str) -> str:
    return f"""
SELECT compdesc, CAST(COUNT(*) AS BIGINT) AS total_complaints,
       CAST(COUNT(*) FILTER (WHERE crash = 'Y') AS BIGINT) AS crash_related,
       CAST(COUNT(*) FILTER (WHERE fire = 'Y') AS BIGINT) AS fire_related,
       CAST(SUM(injured) AS BIGINT) AS total_injuries, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM cmpl_store
WHERE yeartxt BETWEEN '{years[0]}' AND '{years[1]}' AND maketxt NOT IN ({makes})
GROUP BY compdesc
ORDER BY total_complaints DESC, compdesc ASC NULLS LAST
LIMIT 50
"""


COMPONENT_ANALYSIS_SQL = _component_sql(("2020", "2024"), "'UNKNOWN','FIRESTONE','GOODYEAR'")
COMPONENT_ANALYSIS_BOOTSTRAP_SQL = _component_sql(("2015", "2024"), "'UNKNOWN','FIRESTONE','GOODYEAR'")

YEARLY_TRENDS_SQL = """
SELECT yeartxt AS year, CAST(COUNT(*) AS BIGINT) AS total_complaints,
       CAST(COUNT(*) FILTER (WHERE crash = 'Y') AS BIGINT) AS crashes,
       CAST(COUNT(*) FILTER (WHERE fire = 'Y') AS BIGINT) AS fires,
       CAST(SUM(injured) AS BIGINT) AS injuries, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM cmpl_store WHERE yeartxt BETWEEN '2020' AND '2024'
GROUP BY yeartxt ORDER BY year
"""

COMPLAINT_TRENDS_SQL = """
WITH d AS (
  SELECT maketxt, modeltxt, yeartxt, TRY_STRPTIME(ldate, '%Y%m%d') AS filed FROM cmpl_store
  WHERE yeartxt BETWEEN '2015' AND '2024' AND maketxt IN ('FORD','CHEVROLET','SUBARU','HONDA','TOYOTA')
    AND regexp_full_match(ldate, '[0-9]{8}'))
SELECT maketxt, modeltxt, yeartxt, CAST(year(filed) AS INTEGER) AS complaint_year,
       CAST(quarter(filed) AS INTEGER) AS complaint_quarter, CAST(COUNT(*) AS BIGINT) AS complaint_count
FROM d WHERE filed IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
ORDER BY complaint_year DESC, complaint_quarter DESC, maketxt, modeltxt, yeartxt
"""

TOP_RECALLED_VEHICLES_SQL = """
SELECT maketxt, modeltxt, yeartxt, CAST(COUNT(*) AS BIGINT) AS recall_count,
       CAST(SUM(potaff) AS BIGINT) AS total_units_affected
FROM rcl_store WHERE yeartxt BETWEEN '2020' AND '2024'
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
ORDER BY recall_count DESC, maketxt ASC NULLS LAST, modeltxt ASC NULLS LAST, yeartxt ASC NULLS LAST
LIMIT 100
"""


def _cost_sql(makes: str, k: int, dollars_out: bool) -> str:
    cost_cols = ("CASE WHEN estimated_cost IS NULL THEN NULL ELSE '$' || format('{:,}', estimated_cost) END "
                 "AS total_cost, CASE WHEN savings IS NULL THEN NULL ELSE '$' || format('{:,}', savings) END "
                 "AS savings_if_reduced_10pct") if dollars_out else \
        "estimated_cost, savings AS savings_if_reduced_10pct"
    return f"""
WITH g AS (
  SELECT compdesc, COUNT(*) AS total_complaints, COUNT(*) FILTER (WHERE crash = 'Y') AS crash_count,
         SUM(injured) AS total_injuries
  FROM cmpl_store WHERE yeartxt BETWEEN '2020' AND '2024' AND maketxt NOT IN ({makes})
  GROUP BY compdesc),
c AS (
  SELECT compdesc, CAST(total_complaints AS BIGINT) AS total_complaints, CAST(crash_count AS BIGINT) AS crash_count,
         CAST(total_injuries AS BIGINT) AS total_injuries,
         CAST(5000 * total_complaints + 50000 * crash_count + 100000 * total_injuries AS BIGINT) AS estimated_cost
  FROM g),
s AS (SELECT *, CAST(ROUND(CAST(estimated_cost AS DECIMAL(38,2)) * 0.10) AS BIGINT) AS savings FROM c)
SELECT compdesc, total_complaints, crash_count, total_injuries, {cost_cols}
FROM s ORDER BY s.estimated_cost DESC NULLS FIRST, compdesc ASC NULLS LAST LIMIT {k}
"""


COMPONENT_COST_IMPACT_SQL = _cost_sql("'UNKNOWN','FIRESTONE','GOODYEAR'", 50, False)
COMPONENT_COST_REPORT_SQL = _cost_sql("'UNKNOWN','FIRESTONE'", 10, True)

YEARLY_RANKINGS_SQL = """
WITH c AS (SELECT maketxt, modeltxt, yeartxt, COUNT(*) AS complaints FROM cmpl_store
           WHERE yeartxt BETWEEN '2020' AND '2024' GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY yeartxt ORDER BY complaints DESC,
                                   maketxt ASC NULLS LAST, modeltxt ASC NULLS LAST) AS rn FROM c)
SELECT maketxt, modeltxt, yeartxt, CAST(complaints AS BIGINT) AS complaints, CAST(rn AS INTEGER) AS rank_in_year
FROM r WHERE rn <= 10
"""

REPEAT_OFFENDERS_SQL = f"""
SELECT maketxt, modeltxt, CAST(COUNT(DISTINCT yeartxt) AS BIGINT) AS years_in_top10,
       CAST(SUM(complaints) AS BIGINT) AS total_complaints,
       string_agg(yeartxt, ',' ORDER BY yeartxt) AS problem_years
FROM ({YEARLY_RANKINGS_SQL}) y
GROUP BY maketxt, modeltxt HAVING COUNT(DISTINCT yeartxt) >= 3
ORDER BY years_in_top10 DESC, total_complaints DESC, maketxt ASC NULLS LAST, modeltxt ASC NULLS LAST
"""

COMPONENT_PARETO_SQL = f"""
WITH t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_complaints DESC, compdesc ASC NULLS LAST) AS rn
           FROM ({COMPONENT_ANALYSIS_SQL}) a)
SELECT CAST(rn AS INTEGER) AS rank, compdesc AS component, total_complaints, crash_related, fire_related,
       total_injuries,
       100.0 * SUM(total_complaints) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / SUM(total_complaints) OVER () AS cumulative_pct
FROM t WHERE rn <= 20 ORDER BY rank
"""

DASHBOARD_COST_LEADERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY estimated_cost DESC NULLS FIRST, compdesc ASC NULLS LAST) AS INTEGER) AS rank,
       compdesc AS component, total_complaints, crash_count, total_injuries, estimated_cost, savings_if_reduced_10pct
FROM ({COMPONENT_COST_IMPACT_SQL}) c ORDER BY rank LIMIT 15
"""

DASHBOARD_TOP_RECALLED_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY recall_count DESC, maketxt ASC NULLS LAST, modeltxt ASC NULLS LAST,
                               yeartxt ASC NULLS LAST) AS INTEGER) AS rank,
       maketxt AS make, modeltxt AS model, yeartxt AS year, recall_count, total_units_affected
FROM ({TOP_RECALLED_VEHICLES_SQL}) t ORDER BY rank LIMIT 20
"""
