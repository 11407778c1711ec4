"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from dataclasses import dataclass

import duckdb
import pandas as pd

TABLES = ("cmpl_store", "rcl_store", "cmpl_bulk_rows", "cmpl_file_lines", "cmpl_api_responses", "rcl_api_responses",
          "etl_state_log", "alert_payloads", "alert_marks")


@dataclass
class Result:
    columns: list[str]
    rows: list[tuple]


def vehicle_counts(con: duckdb.DuckDBPyConnection) -> pd.DataFrame:
    """Distinct complaints and campaigns per vehicle in the scoring scope, counted row by row in Python."""
    complaints, recalls = defaultdict(set), defaultdict(set)
    for *vehicle, cmplid in con.execute("SELECT maketxt, modeltxt, yeartxt, cmplid FROM cmpl_store").fetchall():
        make, model, year = vehicle
        if None not in vehicle and "2010" <= year <= "2025" and "CHILD SEAT" not in model \
                and make not in {"UNKNOWN", "FIRESTONE", "GOODYEAR", "MICHELIN"}:
            complaints[tuple(vehicle)].add(cmplid)
    for *vehicle, campno in con.execute("SELECT maketxt, modeltxt, yeartxt, campno FROM rcl_store").fetchall():
        recalls[tuple(vehicle)].add(campno)
    rows = [(*v, len(ids - {None}), len(recalls.get(v, set()) - {None})) for v, ids in complaints.items()]
    return pd.DataFrame(rows, columns=["maketxt", "modeltxt", "yeartxt", "total_complaints", "total_recalls"])


def duck(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if "vehicle_risk_summary" in sql:
        con.register("vehicle_risk_summary", vehicle_counts(con))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, expected: Result, ordered: bool = False) -> None:
    assert list(spark_df.columns) == expected.columns, (spark_df.columns, expected.columns)
    got = rows_of_spark(spark_df)
    want = [tuple(_norm(x) for x in r) for r in expected.rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
