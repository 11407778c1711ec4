"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is written and read again before
the next begins, so that a stage can be repeated alone. All but the last return the columns that they were
given, whatever their names. Null and empty texts pass every stage, as do rows without a ``doc_id``; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.llm import line_runs, ngram_join, packing, passages, queries, toxicity
from recallradar.session import run_folder


def _bare(docs: DataFrame) -> DataFrame:
    """Key and text, and all other columns as one, so that none meets a name that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"))


def _like(out: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the texts of ``out``."""
    return out.select(*(F.col("text") if c == "text" else F.col(f"own.`{c}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score_documents(_bare(docs), queries.toxicity_model(docs, sf_dir))
    return _like(scored.where(scored.score < toxicity.TOXIC_SCORE), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; one that held nothing else goes."""
    out = line_runs.remove_repeated_lines(_bare(docs))
    return _like(out.where("n_removed_lines = 0 or n_removed_lines < n_lines"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; one that held nothing else goes."""
    out = passages.remove_repeated_passages(_bare(docs))
    return _like(out.where("n_removed = 0 or n_removed < n_words"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
