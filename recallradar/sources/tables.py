"""Reading the stored tables with their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet
files). A table that does not exist yet reads as an empty DataFrame with its
schema, which is how the stores start out before the first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recallradar.schemas import TABLE_SCHEMAS
from recallradar.sources import fs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    present = [p for p in paths if fs.exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_parquet(spark, TABLE_SCHEMAS[name], table_path(root, name))
