"""Bulk complaint files: pipe-delimited, Latin-1, with a header line.

Files differ in the order and number of their columns, so a column is found by its name in each file's own
header. Quotes are ordinary characters, since a narrative may start with one that would otherwise swallow
the following separators. Values never hold the separator or a line break, so files are split across tasks
like any text file. A line's place in its file, which decides which line wins for a repeated id, is rebuilt
from the split's byte offset (``_metadata``) and the row's place within its task: a split holds no more lines
than bytes, so their sum grows from line to line in a file of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.schemas import BULK_FIELDS, LOADED_FILE_COLUMNS

LINE_SCHEMA = "line string"
# The separator is a character that no line holds, so a row is a whole line.
LINE_OPTIONS = {
    "sep": "\x01",
    "header": "false",
    "encoding": "ISO-8859-1",
    "quote": "",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SEPARATOR = r"\|"


def file_columns(raw: DataFrame) -> DataFrame:
    """Add the file name and the byte offset of the split each row was read from."""
    return raw.select("*", F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("_block"))


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: a number that grows with each row's line within its file.

    ``opens`` tells whether it lies in the split that begins the file. A split may end with the line that starts
    at the next one's offset, hence the 1 added from the second split on.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    opens = F.col("_block") == 0
    return (lines.withColumn("line_no", F.col("_block") + row_in_task + F.when(opens, 0).otherwise(1))
            .withColumn("opens", opens).drop("_block"))


def header_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of the first line of each file, for lines placed by ``with_line_positions``."""
    return (lines.where("opens").groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first"))
            .select("file_name", "first.*"))


def named_fields(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = BULK_FIELDS,
                 required: Sequence[str] = LOADED_FILE_COLUMNS) -> DataFrame:
    """``file_name``, ``line_no``, the text of ``columns`` and ``problem`` for every line but the headers.

    ``headers`` holds ``file_name``, ``line_no`` and ``line``; a later line with the text of the header is data.

    A column is the first whose header is its name in upper case; one that a file lacks is NULL, as are
    fields missing at the end of a line. A line has a ``problem``, and no fields, when its file lacks a
    ``required`` column (``unusable_file``) or when it has more fields than the header (``too_many_fields``).
    """
    names = F.split("line", SEPARATOR, -1)
    places = headers.select(
        "file_name", F.col("line").alias("header"), F.col("line_no").alias("header_no"), F.size(names).alias("width"),
        F.struct(*[(F.array_position(names, c.upper()) - 1).cast("int").alias(c) for c in columns]).alias("at"))
    usable = F.col("header").isNotNull()
    for c in required:
        usable = usable & (F.col(f"at.{c}") >= 0)
    problem = (F.when(~F.coalesce(usable, F.lit(False)), "unusable_file")
               .when(F.size("fields") > F.col("width"), "too_many_fields"))
    return (lines.join(places, "file_name", "left").where(~F.col("line_no").eqNullSafe(F.col("header_no")))
            .withColumn("fields", F.split("line", SEPARATOR, -1)).withColumn("problem", problem)
            .select("file_name", "line_no",
                    *[F.when(F.col("problem").isNull(), F.get("fields", F.col(f"at.{c}"))).alias(c) for c in columns],
                    "problem"))


def complaint_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of landed files as text: file_name, line_no, line and opens, headers included."""
    return with_line_positions(file_columns(spark.read.schema(LINE_SCHEMA).options(**LINE_OPTIONS).csv(path)))


def read_complaint_file(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bulk files by their header names (see ``named_fields``)."""
    lines = complaint_file_lines(spark, path)
    return named_fields(lines, header_lines(lines))
