"""Append-only tables made of a base table plus committed segments.

Parquet files cannot be updated in place, so a store grows by segments. A segment is written into a fresh
attempt folder and becomes visible only when the table's log names that attempt. A job stopped half-way
therefore leaves no visible rows, and running it again writes a new attempt and commits it. A segment that is
already committed is never written again, which makes a replayed micro-batch (same segment name) a no-op.

The log is a folder of small numbered files, each created only if its number is free. Of two jobs that commit
at once, one takes the next number; the other reads the log again, and gives way if its segment is there by
then. The numbers are the order of commits: what came before a segment, and which one is the newest, follows
them, so jobs may name their segments as they like and still share a table. Two loads that may bring the same
ids should still not overlap, since each takes only what was committed before it began for known.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallradar.sources import fs
from recallradar.sources.tables import read_parquet

LOG = "_commits"
#: Numbers that a segment's rows may take up in the table's ``sequence`` column.
SEGMENT_NUMBERS = 1 << 32


@dataclass(frozen=True)
class Commit:
    place: int
    name: str
    path: str
    rows: int


class AppendOnlyTable:
    """``sequence`` names a column whose numbers start anew in each segment; readers see them continue by commit."""

    def __init__(self, spark: SparkSession, schema: StructType | None, base: Sequence[str] = (),
                 segments: str | None = None, sequence: str | None = None):
        self.spark = spark
        self.schema = schema
        self.base = list(base)
        self.segments = segments.rstrip("/") if segments else None
        self.sequence = sequence

    def _log(self) -> list[Commit | None]:
        """All commits in their order; None for a number whose writer stopped before it named its segment."""
        if not self.segments:
            return []
        out: list[Commit | None] = []
        for place, path in enumerate(fs.child_files(self.spark, f"{self.segments}/{LOG}"), 1):
            entry = (fs.read_text(self.spark, path) or "").split()
            out.append(Commit(place, entry[0], f"{self.segments}/{entry[0]}/{entry[1]}", int(entry[2])) if entry else None)
        return out

    def commits(self) -> list[Commit]:
        """Every committed segment, oldest commit first; if two jobs committed one at once, the first counts."""
        found: dict[str, Commit] = {}
        for commit in self._log():
            if commit:
                found.setdefault(commit.name, commit)
        return list(found.values())

    def commit_of(self, name: str) -> Commit | None:
        return next((commit for commit in self.commits() if commit.name == name), None)

    def is_committed(self, name: str) -> bool:
        return self.commit_of(name) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """All rows: the base plus every committed segment.

        With ``before``, what the job that writes that segment may build on: all segments while it is not
        committed, and those committed earlier once it is.
        """
        commits = self.commits()
        names = [commit.name for commit in commits]
        commits = commits[:names.index(before)] if before in names else commits
        if lost := [commit.path for commit in commits if not fs.exists(self.spark, commit.path)]:
            raise FileNotFoundError(f"committed segments without their rows: {lost}")
        if self.sequence and commits:
            return read_parquet(self.spark, self.schema, *self.base).unionByName(self._continued(commits))
        return read_parquet(self.spark, self.schema, *self.base, *(commit.path for commit in commits))

    def read_after(self, place: int | None) -> tuple[DataFrame, int]:
        """Rows committed after the commit at ``place`` (None: all rows, those of the base too), and the newest place."""
        commits = self.commits()
        paths = [commit.path for commit in commits if commit.place > (place or 0)]
        rows = read_parquet(self.spark, self.schema, *([] if place is not None else self.base), *paths)
        return rows, max((commit.place for commit in commits), default=0)

    def _continued(self, commits: list[Commit]) -> DataFrame:
        places = self.spark.createDataFrame([(commit.path.rsplit("/", 1)[1], commit.place) for commit in commits],
                                            "attempt string, place long")
        rows = self.spark.read.schema(self.schema).parquet(*(commit.path for commit in commits))
        attempt = F.element_at(F.split("_metadata.file_path", "/"), -2)
        number = (F.col("place") * SEGMENT_NUMBERS + F.col(self.sequence)).alias(self.sequence)
        return rows.withColumn("attempt", attempt).join(places, "attempt").select(
            *(number if c == self.sequence else c for c in self.schema.fieldNames()))

    def count(self) -> int:
        """Rows of the whole table; segments were counted as they were written."""
        return read_parquet(self.spark, self.schema, *self.base).count() + sum(commit.rows for commit in self.commits())

    def read_segment(self, name: str) -> DataFrame:
        """The rows of one committed segment, with the columns they were written with."""
        commit = self.commit_of(name)
        if not commit:
            raise ValueError(f"segment {name} is not committed")
        return self.spark.read.parquet(commit.path)

    def segment_rows(self, name: str) -> int:
        """How many rows a segment was written with; 0 if it is not committed."""
        commit = self.commit_of(name)
        return commit.rows if commit else 0

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` as segment ``name`` unless it is committed already; return the segment's rows."""
        if self.segments is None:
            raise ValueError("this table has no segment folder to append to")
        if not self.is_committed(name):
            attempt = f"attempt-{uuid.uuid4().hex}"
            path = f"{self.segments}/{name}/{attempt}"
            rows.write.mode("errorifexists").parquet(path)
            written = self.spark.read.schema(rows.schema).parquet(path).count()  # reads the files' footers only
            self._commit(name, f"{name} {attempt} {written}")
        return self.read_segment(name)

    def _commit(self, name: str, entry: str) -> None:
        """Take the next free number of the log, unless another job has committed the segment meanwhile."""
        while name not in [commit.name for commit in self.commits()]:
            place = len(self._log()) + 1
            fs.create_text(self.spark, f"{self.segments}/{LOG}/{place:012d}", entry)
