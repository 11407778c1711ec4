"""Report jobs against DuckDB SQL over the same tables, at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recallradar.operators import defects
from tests.oracle import assert_same, duck


def test_which_systems_a_component_text_names(spark):
    texts = {"Engine, HYDRAULIC": ["ENGINE"], "STEERING:PUMP,AIR BAGS": ["AIR BAGS", "STEERING"], " brakes ,,:x,BRAKES": ["BRAKES"],
             "": [], None: []}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select("text", defects.systems_of(F.array("text")).alias("systems"))
    assert {r.text: r.systems for r in got.collect()} == texts
