"""Publishing derived tables: the six weekly marts, the initial-build tables, and file exports.

The marts of one refresh are written, as concurrent jobs, under
``<warehouse>/marts/<run_id>/<attempt>/<mart>`` and then published by
appending one row, naming that attempt folder, to the ``runs`` table. Readers
follow the newest published run, so they see all six tables of one run or all
six of the previous one: a refresh stopped before its runs row leaves the
previous run visible, and its partial files are never read.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from recallradar.functions import scopes
from recallradar.operators import marts, risk
from recallradar.operators.marts import (COMPLAINT_TRENDS_SQL, COMPONENT_ANALYSIS_BOOTSTRAP_SQL, COMPONENT_ANALYSIS_SQL,
                                         COMPONENT_COST_IMPACT_SQL, REPEAT_OFFENDERS_SQL, TOP_RECALLED_VEHICLES_SQL,
                                         YEARLY_TRENDS_SQL)
from recallradar.operators.risk import (VEHICLE_RISK_SCORES_BOOTSTRAP_SQL, VEHICLE_RISK_SCORES_SQL,
                                        ZERO_RECALL_VEHICLES_SQL)
from recallradar.plans import loads, reports
from recallradar.session import run_folder, staged
from recallradar.sources import exports
from recallradar.sources.store import AppendOnlyTable
from recallradar.sources.tables import read_table

RUNS = StructType([StructField("run_id", StringType()), StructField("published_at", TimestampNTZType()),
                   StructField("path", StringType()), StructField("marts", ArrayType(StringType()))])

CUBE_KEY = ("maketxt", "modeltxt", "yeartxt", "compdesc")
COMPLAINT_CUBE = StructType([*(StructField(c, StringType()) for c in CUBE_KEY),
                             *(StructField(c, LongType()) for c in ("rows", "crashes", "fires", "injured", "deaths"))])

WEEKLY_MARTS = ("vehicle_risk_scores", "component_analysis", "yearly_trends", "top_recalled_vehicles",
                "repeat_offenders", "component_cost_impact")


def complaint_cube(complaints: DataFrame) -> DataFrame:
    """Complaint measures per (vehicle, component): the one scan of the complaint store a refresh makes.

    Every weekly mart but the recall one is a roll-up of this table, because
    their scopes test only make, model and year and they group by the vehicle,
    its year or the component. Counting rows stands for counting distinct ids
    because the store holds each complaint id once.
    """
    return complaints.groupBy(*CUBE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("crash") == "Y").alias("crashes"),
        F.count_if(F.col("fire") == "Y").alias("fires"), F.sum("injured").alias("injured"),
        F.sum("deaths").alias("deaths"))


def _measures_from_cube(count: str, crash: str, fire: str | None, injuries: str, deaths: str | None) -> list:
    cols = [F.sum("rows").alias(count), F.sum("crashes").alias(crash)]
    if fire:
        cols.append(F.sum("fires").alias(fire))
    cols.append(F.sum("injured").alias(injuries))
    if deaths:
        cols.append(F.sum("deaths").alias(deaths))
    return cols


def merged_cube(store: AppendOnlyTable, warehouse: str) -> DataFrame:
    """The cube of the whole complaint store, counting only what was stored since the last call.

    Every call keeps the cube of the new segments under ``warehouse``. As the store holds each complaint
    once, the kept cubes add up to that of all rows.
    """
    kept = AppendOnlyTable(store.spark, COMPLAINT_CUBE, [], f"{warehouse}/complaint_cubes")
    counted = kept.commits()
    new, newest = store.read_after(int(counted[-1].name.removeprefix("upto-")) if counted else None)
    kept.append(complaint_cube(new), f"upto-{newest:012d}")
    return kept.read().groupBy(*CUBE_KEY).agg(*(F.sum(c).alias(c) for c in COMPLAINT_CUBE.fieldNames() if c not in CUBE_KEY))


def weekly_marts(complaints: DataFrame, recalls: DataFrame) -> dict[str, DataFrame]:
    """The six weekly marts from the current stores, reading the complaint store once."""
    return marts_from_cube(complaint_cube(complaints), recalls)


def marts_from_cube(cube: DataFrame, recalls: DataFrame) -> dict[str, DataFrame]:
    """The six weekly marts from the complaint cube and the recall store.

    The cube is written out first, so each mart is a small roll-up and a lost
    executor does not send the refresh back to the raw scan.
    """
    cube = staged(cube)
    vehicles = scopes.SCORING.apply(cube).groupBy(*marts.KEY).agg(F.sum("rows").alias("total_complaints"))
    r = (recalls.where(F.col("campno").isNotNull()).groupBy(*marts.KEY)
         .agg(F.countDistinct("campno").alias("total_recalls")))
    summary = vehicles.join(r, marts.KEY, "left").select(
        *marts.KEY, F.col("total_complaints").cast("long"),
        F.coalesce("total_recalls", F.lit(0)).cast("long").alias("total_recalls"))
    comps = (scopes.COMPONENTS.apply(cube).groupBy("compdesc")
             .agg(*_measures_from_cube("total_complaints", "crash_related", "fire_related", "total_injuries",
                                       "total_deaths")))
    years = (scopes.RECENT_YEARS.apply(cube).groupBy(F.col("yeartxt").alias("year"))
             .agg(*_measures_from_cube("total_complaints", "crashes", "fires", "injuries", "deaths")))
    per_vehicle = (scopes.RECENT_YEARS.apply(cube).groupBy(*marts.KEY)
                   .agg(F.sum("rows").cast("long").alias("complaints")))
    ranked = marts.rank_vehicles_in_year(per_vehicle)
    costs = (scopes.COMPONENTS.apply(cube).groupBy("compdesc")
             .agg(*_measures_from_cube("total_complaints", "crash_count", None, "total_injuries", None)))
    return {
        "vehicle_risk_scores": risk.risk_scores(summary),
        "component_analysis": marts.top_components(comps),
        "yearly_trends": years.orderBy("year"),
        "top_recalled_vehicles": marts.top_recalled_vehicles(recalls),
        "repeat_offenders": marts.repeat_offenders(ranked),
        "component_cost_impact": marts.cost_impact_from(costs),
    }


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def runs_table(spark: SparkSession, warehouse: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, RUNS, [], f"{warehouse}/runs")


def publish_marts(tables: dict[str, DataFrame], warehouse: str, run_id: str) -> DataFrame:
    """Write every table under the run, then publish the run; return (mart, row_count) as published.

    The tables go to a fresh attempt folder, so a rerun of a stopped refresh
    never reads or replaces what the stopped attempt left behind.
    """
    spark = next(iter(tables.values())).sparkSession
    runs = runs_table(spark, warehouse)
    if not runs.is_committed(run_id):
        path = f"{warehouse}/marts/{run_id}/attempt-{uuid.uuid4().hex}"
        write_all({f"{path}/{name}": df for name, df in tables.items()})
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        runs.append(spark.createDataFrame([(run_id, now, path, list(tables))], RUNS), run_id)
    return mart_row_counts(spark, warehouse, list(tables), run_id)


def write_all(outputs: dict[str, DataFrame], parallel: int = 6) -> None:
    """Write independent tables as concurrent Spark jobs; raise if any write fails."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        futures = [pool.submit(df.write.mode("errorifexists").parquet, path) for path, df in outputs.items()]
        for f in futures:
            f.result()


def run_path(spark: SparkSession, warehouse: str, run_id: str | None = None) -> str:
    """Folder of a published run's marts (the newest published run by default)."""
    runs = runs_table(spark, warehouse)
    if run_id is None:
        committed = runs.commits()
        if not committed:
            raise LookupError("no published run yet")
        run_id = committed[-1].name
    return runs.read_segment(run_id).first()["path"]


def read_mart(spark: SparkSession, warehouse: str, name: str, run_id: str | None = None) -> DataFrame:
    """A mart of the given run, or of the newest published run."""
    return spark.read.parquet(f"{run_path(spark, warehouse, run_id)}/{name}")


def mart_row_counts(spark: SparkSession, warehouse: str, names: list[str], run_id: str | None = None) -> DataFrame:
    """Row count of each mart of a published run, as one DataFrame (one aggregate per mart)."""
    path = run_path(spark, warehouse, run_id)
    parts = [spark.read.parquet(f"{path}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("mart"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(spark: SparkSession, root: str, warehouse: str, run_id: str | None = None,
                  complaints: DataFrame | None = None, recalls: DataFrame | None = None) -> DataFrame:
    complaints = complaints if complaints is not None else reports.complaints(spark, root)
    recalls = recalls if recalls is not None else reports.recalls(spark, root)
    return publish_marts(weekly_marts(complaints, recalls), warehouse, run_id or new_run_id())


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_marts(spark, root, run_folder(spark, "mart_refresh"))


def bootstrap_tables(complaints: DataFrame, recalls: DataFrame) -> dict[str, DataFrame]:
    bootstrap = risk.risk_scores_bootstrap(risk.vehicle_risk_summary(complaints, recalls))
    return {
        "vehicle_risk_scores_bootstrap": bootstrap,
        "zero_recall_vehicles": risk.zero_recall_vehicles(bootstrap),
        "component_analysis_bootstrap": marts.component_analysis(complaints, scopes.COMPONENTS_BOOTSTRAP),
        "complaint_trends": marts.complaint_trends(complaints),
    }


def write_bootstrap(tables: dict[str, DataFrame], warehouse: str, build_id: str) -> DataFrame:
    """Write each initial-build table as build ``build_id`` (the newest build is the current one);
    return row counts."""
    spark = next(iter(tables.values())).sparkSession
    # The tables are independent, so their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(AppendOnlyTable(spark, None, [], f"{warehouse}/{name}").append, df, build_id)
                   for name, df in tables.items()}
        written = {name: f.result() for name, f in futures.items()}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bootstrap_build(spark: SparkSession, root: str) -> DataFrame:
    return write_bootstrap(bootstrap_tables(reports.complaints(spark, root), reports.recalls(spark, root)),
                           run_folder(spark, "bootstrap_build"), new_run_id())


def scores_csv_export(spark: SparkSession, root: str) -> DataFrame:
    scores = reports.vehicle_risk_scores(spark, root)
    path = run_folder(spark, "scores_csv_export") + "/vehicle_risk_scores_csv"
    exports.export_csv(scores, path)
    return exports.read_csv_export(spark, path, scores.schema)


def component_csv_export(spark: SparkSession, root: str) -> DataFrame:
    comps = reports.component_analysis(spark, root)
    path = run_folder(spark, "component_csv_export") + "/component_analysis_csv"
    exports.export_csv(comps, path)
    return exports.read_csv_export(spark, path, comps.schema)


def new_recalls_json_export(spark: SparkSession, root: str) -> DataFrame:
    """The campaigns the recall ingest appends, written as JSON records and read back."""
    work = run_folder(spark, "new_recalls_json_export")
    appended = loads.ingest_recall_responses(read_table(spark, root, "rcl_api_responses"),
                                             loads.recall_store(spark, root, work + "/rcl_store"), None,
                                             "load-0001", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    path = work + "/new_recalls_json"
    if not exports.export_json(appended, path):
        return spark.createDataFrame([], appended.schema)
    return exports.read_json_export(spark, path, appended.schema)


def _counts_sql(label: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) t" for name, sql in parts.items())


MART_REFRESH_SQL = _counts_sql("mart", {
    "vehicle_risk_scores": VEHICLE_RISK_SCORES_SQL, "component_analysis": COMPONENT_ANALYSIS_SQL,
    "yearly_trends": YEARLY_TRENDS_SQL, "top_recalled_vehicles": TOP_RECALLED_VEHICLES_SQL,
    "repeat_offenders": REPEAT_OFFENDERS_SQL, "component_cost_impact": COMPONENT_COST_IMPACT_SQL})

BOOTSTRAP_BUILD_SQL = _counts_sql("table_name", {
    "vehicle_risk_scores_bootstrap": VEHICLE_RISK_SCORES_BOOTSTRAP_SQL, "zero_recall_vehicles": ZERO_RECALL_VEHICLES_SQL,
    "component_analysis_bootstrap": COMPONENT_ANALYSIS_BOOTSTRAP_SQL, "complaint_trends": COMPLAINT_TRENDS_SQL})
