"""The toxicity model by held-out accuracy, and the sentences it blames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from conftest import data_dir
from recallradar.llm import queries, toxicity


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    rank = np.argsort(np.argsort(scores))
    positive = labels == 1
    return (rank[positive].sum() - positive.sum() * (positive.sum() - 1) / 2) / (positive.sum() * (~positive).sum())


def test_held_out_documents_are_told_apart(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.toxic_documents(spark, root).where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    hit = rows.predicted == 1
    figures = (auc(rows.score.to_numpy(), rows.toxic.to_numpy()), (rows.toxic[hit] == 1).mean(), hit[rows.toxic == 1].mean())
    assert figures[0] > 0.93 and figures[1] > 0.9 and figures[2] > 0.7, figures


def test_offending_sentences_are_located(spark):
    """Made-up documents: one sentence with the made-up insult "zorp" makes a document toxic."""
    rng = np.random.default_rng(1)
    words = np.array([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8)])
    texts, toxic = [], rng.integers(0, 2, 400)
    for label in toxic:
        sentences = [" ".join(rng.choice(words, 6)) for _ in range(rng.integers(2, 12))]
        if label:
            sentences[rng.integers(len(sentences))] += " ZORP you"
        texts.append(". ".join(sentences))
    model = toxicity.fit(pa.array(texts), toxic)
    odd = [(1, "Fine words. You zorp! Bye", 1.0), (2, None, 1.0), (3, "", 1.0), (3, "", 1.0), (None, "...", 1.0), (4, "wa\n" * 9000, 1.0)]
    df = spark.createDataFrame(odd, "doc_id long, text string, score double")
    out = toxicity.score_documents(df, model)
    assert out.columns == ["doc_id", "text", "score", "worst_sentence", "worst_score"]
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].worst_sentence == "You zorp!" and got[1].score > 0.7
    assert all(0 <= got[k].score < 0.5 for k in (2, 3, None))
    assert out.count() == 6 and toxicity.score_documents(df.limit(0), model).count() == 0


def test_without_labels_of_both_kinds_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 0), (1, 1), (None, 1), (2, None)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score_documents(docs, model).where(F.col("score") >= toxicity.TOXIC_SCORE).count() == 0


def test_documents_combine_their_sentences_by_noisy_or():
    """Each made-up text, among others and empty ones, scores 1 - product(1 - p) over its sentences taken alone."""
    weights = {"zorp": 2.0, "fine": -1.0, "bad": 0.5}
    vocabulary = toxicity.sentences(pa.array(list(weights)))[1]
    by_hash = {int(toxicity.sentences(pa.array([w]))[1][0]): x for w, x in weights.items()}
    model = toxicity.SentenceModel(vocabulary, np.array([by_hash[int(h)] for h in vocabulary]), -1.5)

    def scores(texts):
        found, _ = toxicity.sentences(pa.array(texts, pa.string()), model.vocabulary)
        return toxicity.noisy_or(model.chances(found), found.bounds)

    alone = {s: scores([s])[0] for s in ("zorp bad!", " fine words.", " x", "bad.", "")}
    assert alone["zorp bad!"] == 1 / (1 + np.exp(-(2.0 + 0.5 - 1.5)))
    texts = [["bad."], [""], ["zorp bad!", " fine words.", " x"], [""], [""], ["bad.", " x"], ["bad."], [""]]
    want = [1 - np.prod([1 - alone[s] for s in sentences]) for sentences in texts]
    assert np.allclose(scores(["".join(t) or None for t in texts]), want)
