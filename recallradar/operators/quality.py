"""Data-quality views of the complaint store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallradar.functions.text import EIGHT_DIGITS, SLASHED_DATE, empty_to_null, slashed_date, yyyymmdd_date


def cross_source_duplicates(complaints: DataFrame) -> DataFrame:
    """Complaints stored twice: a file row whose agency number is another row's id.

    An equi-join on odino = cmplid; cmplid is unique, so each file row matches
    at most one row and no pairs multiply.
    """
    f = complaints.where(F.col("odino").isNotNull()).select(
        F.col("cmplid").alias("file_cmplid"), F.col("odino").alias("_odino"),
        *[F.col(c).alias(f"_f_{c}") for c in ("maketxt", "modeltxt", "yeartxt")])
    a = complaints.select(F.col("cmplid").alias("api_cmplid"),
                          *[F.col(c).alias(f"_a_{c}") for c in ("maketxt", "modeltxt", "yeartxt")])
    same = F.lit(True)
    for c in ("maketxt", "modeltxt", "yeartxt"):
        same = same & (F.col(f"_f_{c}") == F.col(f"_a_{c}"))
    return (f.join(a, F.col("_odino") == F.col("api_cmplid"))
            .where(F.col("file_cmplid") != F.col("api_cmplid"))
            .select("file_cmplid", "api_cmplid", F.coalesce(same, F.lit(False)).alias("same_vehicle")))


def complaint_filing_dates(complaints: DataFrame) -> DataFrame:
    """Each complaint's filing date from either stored layout (``yyyyMMdd`` or ``MM/dd/yyyy``)."""
    ldate = F.col("ldate")
    layout = (F.when(ldate.rlike(EIGHT_DIGITS), F.lit("yyyyMMdd"))
              .when(ldate.rlike(SLASHED_DATE), F.lit("MM/dd/yyyy")))
    filed = F.coalesce(yyyymmdd_date(ldate), slashed_date(ldate))
    return complaints.select("cmplid", layout.alias("layout"), filed.alias("filed_date"))


def merged_complaints(complaints: DataFrame) -> DataFrame:
    """One record per real complaint, from the rows that file and service loads stored for it.

    Rows belong together by the agency's number: ``odino``, or ``cmplid`` where that is missing. Texts come
    from the agency's own row if it has them, else from the other rows in order of their ids. Loaders store
    ``N`` and 0 for missing facts, so any ``Y`` and the largest count win.
    """
    own = F.coalesce(empty_to_null(F.col("odino")), "cmplid")
    order = F.struct(F.col("cmplid") != F.col("agency_no"), "cmplid")

    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)

    def flag(column: str) -> Column:
        return F.max(F.when(F.col(column).isin("Y", "N"), F.col(column))).alias(column)

    filed = F.coalesce(yyyymmdd_date(F.col("ldate")), slashed_date(F.col("ldate")))
    return complaints.withColumn("agency_no", own).groupBy("agency_no").agg(
        F.count(F.lit(1)).alias("rows_merged"), first("maketxt"), first("modeltxt"), first("yeartxt"), flag("crash"),
        flag("fire"), F.max("injured").alias("injured"), F.max("deaths").alias("deaths"),
        F.array_sort(F.collect_set("compdesc")).alias("components"), F.min(filed).alias("filed_date"),
        *[first(c) for c in ("city", "state", "vin", "miles", "cdescr")])


MERGED_COMPLAINTS_SQL = """
WITH c AS (SELECT *, COALESCE(NULLIF(odino, ''), cmplid) AS agency_no,
           CAST(CASE WHEN regexp_full_match(ldate, '[0-9]{8}') THEN TRY_STRPTIME(ldate, '%Y%m%d')
                     WHEN regexp_full_match(ldate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(ldate, '%m/%d/%Y')
                END AS DATE) AS filed FROM cmpl_store),
o AS (SELECT *, row_number() OVER (PARTITION BY agency_no ORDER BY cmplid <> agency_no, cmplid) AS place FROM c)
SELECT agency_no, count(*) AS rows_merged, arg_min(maketxt, place) AS maketxt, arg_min(modeltxt, place) AS modeltxt,
       arg_min(yeartxt, place) AS yeartxt,
       CASE WHEN bool_or(crash = 'Y') THEN 'Y' WHEN bool_or(crash = 'N') THEN 'N' END AS crash,
       CASE WHEN bool_or(fire = 'Y') THEN 'Y' WHEN bool_or(fire = 'N') THEN 'N' END AS fire,
       max(injured) AS injured, max(deaths) AS deaths,
       COALESCE(list_sort(list(DISTINCT compdesc) FILTER (compdesc IS NOT NULL)), []) AS components,
       min(filed) AS filed_date, arg_min(city, place) AS city, arg_min(state, place) AS state, arg_min(vin, place) AS vin,
       arg_min(miles, place) AS miles, arg_min(cdescr, place) AS cdescr
FROM o GROUP BY agency_no
"""

CROSS_SOURCE_DUPLICATES_SQL = """
SELECT f.cmplid AS file_cmplid, a.cmplid AS api_cmplid,
       COALESCE(f.maketxt = a.maketxt AND f.modeltxt = a.modeltxt AND f.yeartxt = a.yeartxt, false) AS same_vehicle
FROM cmpl_store f JOIN cmpl_store a ON f.odino = a.cmplid
WHERE f.odino IS NOT NULL AND f.cmplid <> a.cmplid
"""

COMPLAINT_FILING_DATES_SQL = """
SELECT cmplid,
       CASE WHEN regexp_full_match(ldate, '[0-9]{8}') THEN 'yyyyMMdd'
            WHEN regexp_full_match(ldate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'MM/dd/yyyy' END AS layout,
       CAST(CASE WHEN regexp_full_match(ldate, '[0-9]{8}') THEN TRY_STRPTIME(ldate, '%Y%m%d')
                 WHEN regexp_full_match(ldate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(ldate, '%m/%d/%Y')
            END AS DATE) AS filed_date
FROM cmpl_store
"""
