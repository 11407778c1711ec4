"""The stages over stored documents, and over a table of odd rows."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_stages_keep_columns_and_only_drop(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, root).cache()
        assert after.dtypes == docs.dtypes
        assert 0 < after.count() <= before.count()
        assert after.join(before, "doc_id", "left_anti").count() == 0
        before = after
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_stages_take_odd_rows(spark, odd):
    docs = corpus_pipeline.run(spark, odd)
    assert docs.where("length <= 0 or offset + length > 2048").count() == 0


#: Names that operators use for columns of their own.
CLASHING = ("score", "n_lines", "n_words", "n_removed", "removed", "copy", "label", "labelled", "rest", "own", "key", "runs")


def stage_input(spark, rows):
    columns = ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame([(*row, *CLASHING) for row in rows], f"doc_id long, text string, {columns}")


def test_stages_keep_all_columns(spark, tmp_path):
    """Columns come out of every stage as they went in, also beside null and empty texts and missing keys."""
    text = " ".join(f"word{i}" for i in range(60))
    docs = stage_input(spark, [(1, text), (2, "Something else entirely."), (3, None), (4, ""), (None, "No key."), (5, text)])
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        kept = out.collect()
        assert len(kept) >= 3, name
        assert all(tuple(row[2:]) == CLASHING for row in kept), name


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = stage_input(spark, [])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
