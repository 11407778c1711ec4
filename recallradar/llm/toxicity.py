"""Toxicity of documents from scores of their sentences, learned from labels of whole documents.

Only documents are labelled, not the sentences that make them toxic. Each sentence gets the chance p that it
is toxic, and a document is toxic unless all its sentences are clean: 1 - product of (1 - p), a noisy-or.
Training that document score teaches the sentence model which sentences to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallradar.llm.rows import carried, restored
from recallradar.llm.texts import CASELESS_CODES, WORDS_AT_ONCE, find_words, text_parts

TOXIC_SCORE = 0.7
#: Labelled documents that the model is fitted on at most, chosen by a hash of their key.
TRAINING_DOCUMENTS = 12_000
#: Log-likelihood ratio from which a word counts as related to the label; chance exceeds it about once in 600 words.
RELATED = 10.0
STEPS = 100
STEP_SIZE = 0.15
PENALTY = 2e-5

#: ASCII characters other than letters separate words; full stop, !, ? and line break end a sentence.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])

ADDED = "score double, worst_sentence string, worst_score double"


@dataclass
class Sentences:
    """Distinct known words of each sentence: parallel arrays of sentence and word, and each document's sentences."""

    sentence: np.ndarray
    word: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class SentenceModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def chances(self, found: Sentences) -> np.ndarray:
        total = np.bincount(found.sentence, self.weights[found.word], minlength=int(found.bounds[-1]))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def noisy_or(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1 - product of (1 - p) over each document's sentences; every document has one at least."""
    return -np.expm1(np.add.reduceat(np.log1p(-np.minimum(chances, 1 - 1e-12)), bounds[:-1]))


def sentences(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[Sentences, np.ndarray]:
    """Sentences of all texts, and the word hashes that their words stand for (``vocabulary`` if given)."""
    words = find_words(texts, NOT_LETTERS)
    hashes = words.hashes(CASELESS_CODES)
    closing = np.flatnonzero(SENTENCE_ENDS[words.data]) + 1
    ends = np.unique(np.concatenate([closing, words.texts]))
    # a text without characters still has one, empty sentence
    empty = words.texts[:-1][np.diff(words.texts) == 0]
    per_text = np.diff(np.searchsorted(ends[1:], words.texts, "right"))
    bounds = np.concatenate([[0], np.cumsum(np.maximum(1, per_text))])
    starts = np.sort(np.concatenate([ends[:-1], empty]))
    ends = np.sort(np.concatenate([ends[1:], empty]))
    if vocabulary is None:
        vocabulary = np.unique(hashes)
    word = np.zeros(len(hashes), np.int64)
    for i in range(0, len(hashes), WORDS_AT_ONCE):
        word[i:i + WORDS_AT_ONCE] = np.searchsorted(vocabulary, hashes[i:i + WORDS_AT_ONCE])
    known = np.flatnonzero(vocabulary[np.minimum(word, len(vocabulary) - 1)] == hashes) if len(vocabulary) else word[:0]
    sentence = np.searchsorted(starts, words.starts[known], "right") - 1
    pairs = np.unique(sentence * (len(vocabulary) + 1) + word[known])
    return Sentences(*np.divmod(pairs, len(vocabulary) + 1), bounds, starts, ends), vocabulary


def fit(texts: pa.Array, toxic: np.ndarray) -> SentenceModel:
    """Fit word weights to document labels by gradient descent (Adam) on the noisy-or likelihood.

    Only words that are related to the label beyond chance count; the others would tell single documents apart.
    Without texts of both labels every sentence gets the share of toxic texts.
    """
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    prior = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if not 0 < share < 1:
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), prior)
    parts = list(text_parts([pa.RecordBatch.from_arrays([texts, pa.array(toxic)], names=["text", "toxic"])]))
    vocabulary = _related_words(parts, share)
    found = _joined([sentences(part.column("text"), vocabulary)[0] for part in parts])
    size = np.diff(found.bounds)
    model = SentenceModel(vocabulary, np.zeros(len(vocabulary)), prior - float(np.log(np.mean(size))))
    first, second = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for step in range(1, STEPS + 1):
        chance = model.chances(found)
        score = np.clip(noisy_or(chance, found.bounds), 1e-9, 1 - 1e-9)
        blame = np.repeat(np.where(toxic == 1, -(1 - score) / score, 1.0), size) * chance
        gradient = np.append(np.bincount(found.word, blame[found.sentence], minlength=len(model.weights)), blame.sum()) / len(toxic)
        gradient[:-1] += PENALTY * model.weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        change = STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model = SentenceModel(model.vocabulary, model.weights - change[:-1], model.bias - change[-1])
    return model


def _related_words(parts: list[pa.RecordBatch], share: float) -> np.ndarray:
    """Hashes of the words whose share of toxic documents differs from ``share`` beyond chance, ascending."""
    words, held, toxic = [], [], []
    for part in parts:
        found, vocabulary = sentences(part.column("text"))
        doc = np.searchsorted(found.bounds, found.sentence, "right") - 1
        holder, word = np.divmod(np.unique(doc * max(1, len(vocabulary)) + found.word), max(1, len(vocabulary)))
        words.append(vocabulary)
        held.append(np.bincount(word, minlength=len(vocabulary)))
        toxic.append(np.bincount(word, part.column("toxic").to_numpy()[holder] == 1, len(vocabulary)))
    vocabulary, place = np.unique(np.concatenate(words), return_inverse=True)
    held, toxic = (np.bincount(place, np.concatenate(counts), len(vocabulary)) for counts in (held, toxic))
    return vocabulary[_relation(toxic, held, share) >= RELATED]


def _joined(parts: list[Sentences]) -> Sentences:
    """The sentences of all parts, numbered through, without their places in the text."""
    before = np.cumsum([0, *(part.bounds[-1] for part in parts)])
    return Sentences(np.concatenate([part.sentence + n for part, n in zip(parts, before, strict=False)]),
                     np.concatenate([part.word for part in parts]),
                     np.concatenate([[0], *(part.bounds[1:] + n for part, n in zip(parts, before, strict=False))]),
                     *np.zeros((2, 0), np.int64))


def _relation(toxic: np.ndarray, all_: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of a word's own share of toxic documents against the share among all documents."""
    clean = all_ - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        return 2 * (np.nan_to_num(toxic * np.log(toxic / all_ / share)) + np.nan_to_num(clean * np.log(clean / all_ / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> SentenceModel:
    """Fit on at most TRAINING_DOCUMENTS rows of ``docs`` whose key has a label of 0 or 1.

    Keys with contradicting labels are left out. The sample is drawn from the labels, so that only its texts move.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
             .orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS).select(F.col(key).alias("labelled"), "label"))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sample = texts.join(F.broadcast(known), F.col("key") == F.col("labelled")).select("labelled", "text", "label")
    table = sample.toArrow().sort_by([("labelled", "ascending"), ("text", "ascending")])
    return fit(table.column("text").cast(pa.large_string()).combine_chunks(), table.column("label").to_numpy())


def score_documents(docs: DataFrame, model: SentenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), and the sentence that is most likely toxic with its own score.

    Scores depend on the text alone. A null or empty text scores as one sentence without words. Repeated rows
    and rows without a key are scored like all others.
    """
    rows = carried(docs, key, text)
    schema = StructType([rows.schema["rest"], rows.schema["text"], *StructType.fromDDL(ADDED).fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            texts = part.column("text")
            found, _ = sentences(texts, model.vocabulary)
            chances = model.chances(found)
            data = find_words(texts).data
            worst = [a + int(chances[a:b].argmax()) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
            shown = [data[found.starts[s]:found.ends[s]].tobytes().decode().strip() for s in worst]
            yield pa.RecordBatch.from_arrays([part.column("rest"), texts, pa.array(noisy_or(chances, found.bounds)),
                                              pa.array(shown, pa.string()), pa.array(chances[worst])], names=schema.names)

    return restored(rows.mapInArrow(score, schema), docs, text, "score", "worst_sentence", "worst_score")
