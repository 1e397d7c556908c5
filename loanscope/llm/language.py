"""Language identification, words first and shorter character n-grams after.

A word that the model knows counts by its log frequency in each language. A word
that it doesn't know counts by its character n-grams: by those of four characters
if the model knows any of them, else by those of three, and so on. The language
with the largest sum over a document's words is predicted.

The model is learned from documents whose language is given, and has a fixed
greatest size: the commonest words and n-grams of a bounded sample. Documents,
words and n-grams are shared out evenly among the languages, so that a large
language takes no room from a small one.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.text import held_in_worker, id_bucket, text_slices
from loanscope.session import checkpoint_root

UNKNOWN = "und"
LONGEST = 4
# The model is learned from at most about this many documents, drawn by a hash of their id.
TRAINING_DOCS = 3_000
MODEL_WORDS, MODEL_NGRAMS = 20_000, 40_000
# Words that a worker remembers beside those of the model; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
# Unknown words are scored together once this many of their n-grams wait.
WAITING_NGRAMS = 4_096

_letters = regex.compile(r"\p{L}+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        counts: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            for word, n in Counter(_letters.findall(text.decode().lower())).items():
                counts[lang, word] += n
        langs, words = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
            ["lang", "term", "n"],
        )


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> dict:
    """Term counts per language from documents with a text and a ``lang``.

    Each language may give an equal part of ``training_docs``. If it has more, about
    that many are drawn by a hash of the id. Of more than ``training_docs`` languages
    the largest are learned. The result has ``langs`` and, for words and for
    n-grams (with a blank at each end of a word), their counts in each language.
    """
    checkpoint_root(docs.sparkSession)
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(training_docs).collect()
    if not sizes:
        return {"words": {}, "ngrams": {}, "langs": []}
    part = training_docs / len(sizes)
    chances = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(1.0, part / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < chances[F.col("lang")] * (1 << 30)
    words = (
        known.filter(draw)
        .mapInArrow(_count_words, "lang string, term string, n bigint")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    pieces = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))),
            lambda at, size=size: F.substr(padded, at, F.lit(size)),
        )
        for size in range(1, LONGEST + 1)
    ]
    ngrams = words.select("lang", "n", F.explode(F.flatten(F.array(*pieces))).alias("term"))

    def commonest(terms: DataFrame, most: int) -> dict[str, dict[str, int]]:
        by_lang = terms.groupBy("term", "lang").agg(F.sum("n").alias("n"))
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
        ranked = by_lang.withColumn("place", place).groupBy("term").agg(
            F.min("place").alias("best"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
        )
        return {r.term: r.by for r in ranked.orderBy("best", "term").limit(most).collect()}

    model = {"words": commonest(words, MODEL_WORDS), "ngrams": commonest(ngrams, MODEL_NGRAMS)}
    return model | {"langs": sorted({lang for by in model["words"].values() for lang in by})}


class _Scorer(dict):
    """Rows of log frequencies per language, found by word."""

    def __init__(self, model: dict):
        super().__init__()
        self.langs = model["langs"]
        self._ngram_rows = self._logs(model["ngrams"])
        self._ngrams = {ngram: i for i, ngram in enumerate(model["ngrams"]) if ngram != " "}
        self._waiting, self._sizes = [], []
        rows = self._logs(model["words"])
        self._known = len(rows)
        self.rows = np.vstack([rows, np.zeros((REMEMBERED_WORDS, len(self.langs)))])
        self._words = {word: i for i, word in enumerate(model["words"])}
        self.update(self._words)

    def _logs(self, terms: dict[str, dict[str, int]]) -> np.ndarray:
        counts = np.array([[by.get(lang, 0) for lang in self.langs] for by in terms.values()], float)
        counts = counts.reshape(len(terms), len(self.langs)) + 0.5
        return np.log(counts / counts.sum(axis=0))

    def __missing__(self, word: str) -> int:
        """The row of a word outside the model, which ``_fill_rows`` fills from its n-grams."""
        padded = f" {word} "
        for size in range(LONGEST, 0, -1):
            grams = [padded[i : i + size] for i in range(len(padded) - size + 1)]
            found = [row for row in map(self._ngrams.get, grams) if row is not None]
            if found:
                break
        self._waiting += found
        self._sizes.append(len(found))
        row = self[word] = len(self)
        if len(self._waiting) >= WAITING_NGRAMS:
            self._fill_rows()
        return row

    def _fill_rows(self) -> None:
        """Give the newest words the means of their n-grams' rows; 0 without a known n-gram."""
        new = len(self._sizes)
        sums = np.zeros((new, len(self.langs)))
        np.add.at(sums, np.repeat(np.arange(new), self._sizes), self._ngram_rows[self._waiting])
        self.rows[len(self) - new : len(self)] = sums / np.maximum(self._sizes, 1)[:, None]
        self._waiting, self._sizes = [], []

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its share of the likelihood; ``UNKNOWN`` without a letter or a model."""
        words = _letters.findall(text.lower())
        if not words or not self.langs:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.langs))
        for start in range(0, len(words), REMEMBERED_WORDS // 2):
            if len(self) > self._known + REMEMBERED_WORDS // 2:
                self.clear()
                self.update(self._words)
            part = words[start : start + REMEMBERED_WORDS // 2]
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            if self._sizes:
                self._fill_rows()
            total += self.rows[rows].sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.langs[best], float(share[best] / share.sum())


def _predictions(docs: DataFrame, model: dict):
    """A function of Arrow batches that gives slices with their predictions."""
    shipped, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]):
        scorer = held_in_worker(name, lambda: _Scorer(shipped.value))
        for batch, texts in text_slices(batches):
            yield batch, [scorer.predict(t.decode()) for t in texts]

    return predict


def identify_languages(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    ``lang_pred`` is one of the learned languages, or ``und`` with score 0 if the
    text is null or has no letter. Equal likelihoods go to the first language by
    name. Repeated rows are judged alike; an empty table gives an empty result.
    """
    predict = _predictions(docs, model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in predict(batches):
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` without those whose language can't be told, all columns untouched.

    These are null texts and texts without a letter. If no language could be learned,
    nothing can be told of any document, and all of them stay. Repeated rows stay or
    go together; an empty table gives an empty result.
    """
    if not model["langs"]:
        return docs
    predict = _predictions(docs, model)

    # Only the texts go to the workers, and only the languages come back.
    @F.arrow_udf("string")
    def language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            slices = predict([pa.RecordBatch.from_arrays([texts], ["text"])])
            yield pa.array([lang for _, found in slices for lang, _ in found], pa.string())

    return docs.filter(language("text") != UNKNOWN)


def held_out_languages(docs: DataFrame, folds: int = 3) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned without the second of ``folds`` folds."""
    fold = id_bucket(F.col("doc_id"), folds)
    found = identify_languages(docs, learn_languages(docs.filter(fold != 1)))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")
