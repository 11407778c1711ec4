"""Jobs over the stored tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``<table>.parquet``. What a job returns is small
per row (counts, digests, ids); the operators themselves return texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.llm import (
    byte_bpe,
    embedding_dedup,
    line_runs,
    ngram_join,
    packing,
    passages,
    sharding,
    token_store,
    toxicity,
    vector_search,
    warc,
)
from recallradar.session import run_folder

#: One or more of the bytes that separate words.
GAP = "[\\x20\\x09-\\x0D]+"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one holds in passages of 13 words or more, and a digest of the rest."""
    out = passages.remove_repeated_passages(_documents(spark, root))
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), f"^{GAP}|{GAP}\\z", ""), GAP, " ")
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicate_groups(_documents(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, exactly."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, those removed as later copies of a run of lines, and what is left of its text."""
    out = line_runs.remove_repeated_lines(_documents(spark, root))
    return out.select("doc_id", "n_lines", "n_removed_lines", "removed_lines", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and report every record as read back."""
    folder = run_folder(spark, "archived_pages")
    warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return warc.payload_facts(warc.read_archives(spark, folder))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to a keyed store, and report every document as read back."""
    folder = run_folder(spark, "stored_tokens")
    token_store.write_tokens(_documents(spark, root), folder)
    return token_store.read_documents(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.93."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def held_out(key: str = "doc_id") -> Column:
    """A fixed third of all documents whose labels no model sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, root: str) -> toxicity.SentenceModel:
    labels = docs.sparkSession.read.parquet(f"{root}/labels.parquet")
    return toxicity.train(docs, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the labels of the held-out third."""
    docs = _documents(spark, root)
    scored = toxicity.score_documents(docs, toxicity_model(docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"), "worst_sentence")


def byte_level_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and report digests of both."""
    encoded = byte_bpe.encode_texts(_documents(spark, root)).withColumn("ids_sha256", F.sha2("ids", 256))
    return byte_bpe.decode_texts(encoded).select("doc_id", "n_tokens", "ids_sha256",
                                                 F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard of every document by its key alone, its place there, and its shard once there is one more."""
    out = sharding.shard_documents(_documents(spark, root), sharding.shard_tree(shards), sharding.shard_tree(shards + 1))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
