"""Carrying a table's other columns through an operator whatever their names are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` (long), ``text`` and ``rest``, a struct of all columns but the text, so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.struct(*rest).alias("rest"))


def restored(out: DataFrame, docs: DataFrame, text: str, *added: str) -> DataFrame:
    """The columns of ``docs`` in their order, with the new text, then ``added``, which replace columns of the same name."""
    kept = [F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`").alias(c)
            for c in docs.columns if c not in added]
    return out.select(*kept, *added)
