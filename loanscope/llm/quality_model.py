"""Quality classifier: logistic regression on hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of features.
The weights are learned online with follow-the-regularised-leader updates, which
keep a learning rate per feature and leave useless ones at exactly zero. A
document's score is the sparse dot product of its features with the weights, so
scoring is one pass over the corpus with a model of fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import id_bucket, text_slices

FEATURES = 1 << 18
# The classifier is fitted on at most about this many labelled documents, drawn by a hash of their id.
TRAINING_DOCS = 8_000
PASSES = 4
THRESHOLD = 0.3

# Hashes of words that a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 300_000
_REPEATED = 1  # feature of a word that follows itself


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


_hashes = _Hashes()


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Feature numbers of all words and word pairs of ``text``, repeats included."""
    words = text.split()
    single = np.fromiter(map(_hashes.__getitem__, words), np.uint32, len(words))
    first, second = single[:-1], single[1:]
    pairs = (first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)) >> np.uint32(7)
    pairs[first == second] = _REPEATED
    return np.concatenate([single, pairs]) & np.uint32(FEATURES - 1)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, float]],
    passes: int = PASSES,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights from examples of (distinct features, their values, label); the last is the bias.

    Both labels carry the same weight in all, however rare one is.
    """
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    ones = sum(label for _, _, label in examples)
    share = {1.0: 2 * ones / max(1, len(examples)), 0.0: 2 - 2 * ones / max(1, len(examples))}

    def weights(at):
        steep = z[at]
        return np.where(
            np.abs(steep) > l1, (np.sign(steep) * l1 - steep) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0
        )

    for _ in range(passes):
        for at, values, label in examples:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values / share[label]
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features and their counts, packed, for each labelled text."""
    for batch, texts in text_slices(batches):
        at, counts = [], []
        for text in texts:
            distinct, times = np.unique(hashed_ngrams(text), return_counts=True)
            at.append(distinct.tobytes())
            counts.append(times.astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(at, pa.binary()), pa.array(counts, pa.binary())],
            ["doc_id", "label", "at", "counts"],
        )


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        for label, at, counts in zip(*(batch.column(c).to_pylist() for c in ("label", "at", "counts")), strict=True):
            times = np.frombuffer(counts, np.uint32).astype(np.float64)
            features = np.append(np.frombuffer(at, np.uint32), np.uint32(FEATURES))
            examples.append((features, np.append(times / np.sqrt(max(1.0, times.sum())), 1.0), float(label)))
    yield pa.RecordBatch.from_arrays([pa.array([fit(examples).tobytes()], pa.binary())], ["weights"])


def learn_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Weights learned from documents whose ``doc_id`` has a 0 or 1 in ``labels.quality``.

    If there are more than ``training_docs`` labels, that many are drawn, evenly
    by a hash of the id. They are fitted in one task of bounded size. Without
    labels all weights are zero.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    share = min(1.0, training_docs / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    packed = rows.mapInArrow(_features, "doc_id bigint, label double, at binary, counts binary")
    in_order = packed.repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id", F.lit("order")), "doc_id", "label", "at"
    )
    fitted = in_order.mapInArrow(_fit_task, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(FEATURES + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text.

    ``score`` is the probability of label 1; ``predicted`` is 1 from
    ``threshold`` on. A null or empty text has no features and gets the score of
    the bias. Repeated rows are scored alike; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        bias = float(w[FEATURES])
        for batch, texts in text_slices(batches):
            sums = np.empty(len(texts))
            for i, text in enumerate(texts):
                at = hashed_ngrams(text)
                sums[i] = w[at].sum(dtype=np.float64) / np.sqrt(max(1, len(at)))
            scores = 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted``, learned without the labels of one fold in ``folds``."""
    fold = id_bucket(F.col("doc_id"), folds)
    scored = score_quality(docs, learn_quality(docs, labels.filter(fold != 0)))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")
