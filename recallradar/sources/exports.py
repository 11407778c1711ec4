"""CSV and JSON exports that read back to exactly the rows written.

CSV keeps leading and trailing spaces (the writer trims them by default),
quotes values holding the separator or a quote with RFC 4180 doubling, and
tells NULL (an empty unquoted field) from an empty string (``""``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# The reader maps a quoted empty field to this marker first, because it would
# otherwise equal the NULL spelling (an empty field) and read as NULL.
_EMPTY_MARK = "\u0001empty\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
           .option("enforceSchema", "false").csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])


def export_json(df: DataFrame, path: str) -> bool:
    """Write one JSON object per row; nothing at all when ``df`` is empty. Returns whether it wrote."""
    if df.limit(1).count() == 0:
        return False
    df.write.mode("errorifexists").option("encoding", "UTF-8").json(path)
    return True


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
