"""Removing repeated runs of lines with a suffix array built by prefix doubling.

Lines become line IDs, and every line starts a suffix of its document. Suffixes are ranked by their first
line, then by their first two, four, ... lines: a rank and the rank some lines further on make up the next
pair to sort. Suffixes of one rank form an interval of the suffix array whose longest common prefix covers
at least the lines compared. A line goes exactly when an interval that deep covers it from an earlier
place, so doubling ends at ``min_lines``; hits that overlap or touch then merge to one interval.

A single line is enough where it is long or all that its document holds: the ranks by first line show these.

Suffixes that are alone in their rank cannot lie in a repeated run and drop out before the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallradar.llm.rows import carried, restored

MIN_LINES = 2
#: A line of this many words goes as a later copy on its own; shorter ones recur by chance or as headings.
LONG_LINE_WORDS = 50
#: A line ends at a line break that is not followed by another, so blank lines stay with the line before them.
LINE_BREAK = "\n(?=[^\n])"


def repeated_line_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Per document ``key`` and ``copy`` (a hash of its text): ``runs``, the merged intervals of lines that
    earlier places hold too, as structs of first line and end; copies from different places that touch are one. Earlier means a smaller key, or the same
    document further up. A run has ``min_lines`` lines or more, or is one line that counts alone: one of
    ``LONG_LINE_WORDS`` words or more, or the only line of its document.
    """
    place = ["key", "copy", "line"]
    words = F.btrim("words", F.lit(" \t\r\n"))
    long = words.rlike(rf"^(?:\S++\s++){{{LONG_LINE_WORDS - 1}}}\S")
    lines = _ranked(
        docs.where("key is not null")
        .select("key", F.xxhash64("text").alias("copy"), F.split("text", LINE_BREAK).alias("lines"))
        .select("key", "copy", (F.size("lines") == 1).alias("only"), F.posexplode("lines").alias("line", "words"))
        .select(*place, (F.col("only") | long).alias("alone"), F.xxhash64(words).alias("rank"), F.lit(0).alias("next"))
        .distinct().checkpoint())  # so that the texts are split once
    suffixes = lines.drop("alone")
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        further = suffixes.select("key", "copy", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
        suffixes = _ranked(suffixes.join(further, place))
        depth += step

    later = (_later_copies(suffixes).select(*place, (F.col("line") + min_lines).alias("end"))
             .unionByName(_later_copies(lines).where("alone").select(*place, (F.col("line") + 1).alias("end")))
             .groupBy(*place).agg(F.max("end").alias("end")))
    document = Window.partitionBy("key", "copy").orderBy("line")
    covered = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("line") > covered, F.lit(True)).cast("int")
    return (later.withColumn("opens", opens).withColumn("run", F.sum("opens").over(document))
            .groupBy("key", "copy", "run").agg(F.min("line").alias("first"), F.max("end").alias("end"))
            .groupBy("key", "copy").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("runs")))


def _later_copies(suffixes: DataFrame) -> DataFrame:
    """The suffixes of which an earlier one has the same rank."""
    here = F.struct("key", "copy", "line")
    first = suffixes.groupBy("rank").agg(F.min(here).alias("first"))
    return suffixes.join(first, "rank").where(here > F.col("first"))


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace (rank, next) by the place of that pair in the sorted order of all pairs that occur repeatedly."""
    pairs = suffixes.groupBy("rank", "next").count().where("count > 1").drop("count")
    order = (pairs.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
             .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    return suffixes.join(order, ["rank", "next"]).drop("rank", "next").withColumnRenamed("place", "rank")


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``docs`` without the later copies of every run of at least ``min_lines`` lines that occurs repeatedly.

    Later copies of a single line go too if it has ``LONG_LINE_WORDS`` words or more, or if it is the whole text
    of its document; other single lines stay.

    Lines compare without the white space around them. Adds ``n_lines`` and ``n_removed_lines`` (int) and
    ``removed_lines``, the merged intervals of removed lines (first line, end). A null text has no lines; an empty one has one. A text
    that consists of earlier runs only becomes empty. Rows that repeat key and text are one document, and
    a row without a key keeps its text and removes nothing elsewhere.
    """
    whole = carried(docs, key, text).withColumn("copy", F.xxhash64("text"))
    runs = repeated_line_runs(whole, min_lines)
    lines = F.split("text", LINE_BREAK)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (i >= r["first"]) & (i < r["end"]))), "\n")
    out = (whole.join(runs, ["key", "copy"], "left")
           .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
           .withColumn("n_removed_lines", F.expr("coalesce(aggregate(runs, 0, (n, r) -> n + r.end - r.first), 0)"))
           .withColumn("text", F.when(F.col("runs").isNull(), F.col("text")).otherwise(kept))
           .withColumnRenamed("runs", "removed_lines"))
    return restored(out, docs, text, "n_lines", "n_removed_lines", "removed_lines")
