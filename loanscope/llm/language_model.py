"""Language-model scores of documents: prediction by partial matching over bytes.

The model predicts each byte from the three before it. If that context never saw
the byte, it escapes to the two before it, and so on down to no context at all.
The chance of an escape is estimated from how many different bytes the context
has seen, and bytes that a longer context has ruled out are excluded from the
shorter ones. The score is the sum of the bytes' log probabilities, the end of the
text included.

A plain word model is scored beside it. Both are learned from counts over all
training documents. What they say is joined to the documents: that on frequent words
and byte strings, whose number is bounded by their share of the corpus, is sent to
every worker, and only the rest is shuffled.

A byte's probability depends on the counts of 4-byte strings with the same two bytes in
the middle, and on those of 2-byte strings, which are few. So the byte model is worked
out in parts, each with all strings of some middle bytes, and no count is left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.skew import join_results
from loanscope.llm.text import id_bucket, text_slices
from loanscope.session import work_dir

CONTEXT = 3
# What makes up less than one in this many of all training tokens (or bytes) is rare and joined by a shuffle.
WORD_SHARE, BYTE_SHARE = 4_000_000, 1 << 24
# Parts of the byte model; none has more strings than its middle bytes allow, 65,536 for each two.
PARTS = 512

REMEMBERED_WORDS = 300_000
_WORDS, _BYTES = 0, 1


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _Hashes()


def word_keys(text: bytes) -> np.ndarray:
    """64-bit digests of the words, with A-Z as a-z, and of the end (the empty word)."""
    words = text.lower().split()
    words.append(b"")
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)).view(np.int64)


def byte_grams(text: bytes) -> np.ndarray:
    """Each byte with the three before it as one number; zeros stand before and after the text."""
    data = np.frombuffer(b"\0" * CONTEXT + text + b"\0", np.uint8).astype(np.uint32)
    return data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_slices(batches):
        for kind, keys in ((_WORDS, word_keys), (_BYTES, byte_grams)):
            distinct, times = np.unique(np.concatenate([keys(t) for t in texts]), return_counts=True)
            columns = [np.full(len(distinct), kind, np.int32), distinct.astype(np.int64), times]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n"])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct))


class ByteModel:
    """Byte probabilities by partial matching, from counts of 4-byte strings.

    With ``shorter``, a model of contexts up to one byte from all 2-byte strings, the
    4-byte strings may be only those with certain middle bytes. The model then holds for
    strings with these middle bytes.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: ByteModel | None = None, context: int = CONTEXT):
        self._seen = list(shorter._seen) if shorter else []  # from no context to the longest: strings, their counts
        # Contexts, total count, different bytes, count of those bytes one order lower.
        self._contexts = list(shorter._contexts) if shorter else []
        for order in range(len(self._seen), context + 1):
            strings, n = _summed(grams & np.uint32((1 << 8 * (order + 1)) - 1), counts)
            contexts, place = np.unique(strings >> np.uint32(8), return_inverse=True)
            lower = np.zeros(len(strings))
            if order:
                shorter, m = self._seen[-1]
                lower = m[np.searchsorted(shorter, strings & np.uint32((1 << 8 * order) - 1))]
            sums = [np.bincount(place, w, len(contexts)) for w in (n, np.ones(len(n)), lower)]
            self._seen.append((strings, n))
            self._contexts.append((contexts, *sums))

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def _partial_match(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each string, given those before it."""
        total = np.zeros(len(grams))
        left = np.ones(len(grams), bool)
        mass, kinds = np.zeros(len(grams)), np.zeros(len(grams))  # excluded: count and number of bytes
        for order in range(CONTEXT, -1, -1):
            strings = grams & np.uint32((1 << 8 * (order + 1)) - 1)
            contexts, sums, different, lower = self._contexts[order]
            at, known = self._find(contexts, strings >> np.uint32(8))
            place, seen = self._find(self._seen[order][0], strings)
            if not known.any():
                continue
            new = different[at] - kinds
            room = np.maximum(sums[at] - mass + new, 1e-9)
            hit = left & known & seen
            total[hit] += np.log10(self._seen[order][1][place[hit]] / room[hit])
            miss = left & known & ~seen
            escape = miss & (new > 0)  # with nothing new to offer, escaping is certain
            total[escape] += np.log10(new[escape] / room[escape])
            left &= ~hit
            mass, kinds = np.where(known, lower[at], 0.0), np.where(known, different[at], 0.0)
        total[left] -= np.log10(np.maximum(256 - kinds[left], 1))
        return total

    def score(self, text: bytes) -> float:
        """Log10 probability of ``text`` and its end."""
        return float(self._partial_match(byte_grams(text)).sum())


def _byte_chances(asked: DataFrame, counts: DataFrame, shorter: Broadcast) -> DataFrame:
    """``asked`` (``key, rows``) with ``chance``, the log10 probability of each 4-byte string's last byte.

    ``counts`` (``key, n``) are those of all training strings.
    """

    def match(part: pa.Table) -> pa.Table:
        grams, n, rows = (part[c].to_numpy() for c in ("key", "n", "rows"))
        seen, wanted = n > 0, rows > 0
        model = ByteModel(grams[seen].astype(np.uint32), n[seen].astype(float), shorter.value)
        chances = model._partial_match(grams[wanted].astype(np.uint32))
        return pa.table({"key": grams[wanted], "rows": rows[wanted], "chance": chances})

    none = F.lit(0).cast("bigint")
    both = counts.select("key", "n", none.alias("rows")).unionByName(asked.select("key", none.alias("n"), "rows"))
    middle = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    parts = both.withColumn("part", F.pmod(F.xxhash64(middle), F.lit(PARTS))).groupBy("part")
    return parts.applyInArrow(match, "key bigint, rows bigint, chance double")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the byte model's log10 probability of the whole text, learned
    from ``training``. ``base_score`` sums log10((c + 1) / (N + V + 1)) over the
    document's words and its end, c being the token's count among the N training
    tokens of V kinds; ``n_known`` counts tokens with c > 0. A null text is empty.
    Without training documents every byte is equally likely. Repeated rows are
    scored alike; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return spark.read.schema(table.schema).parquet(os.path.join(folder, name))

    counted = training.select("text").mapInArrow(_count, "kind int, key bigint, n bigint")
    counts = stored("counts", counted.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    totals = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    tokens, kinds = (totals[_WORDS].n, totals[_WORDS].v) if totals else (0, 0)
    grams = totals[_BYTES].n if totals else 0

    words, strings = (counts.filter(F.col("kind") == kind).select("key", "n") for kind in (_WORDS, _BYTES))
    common_word = F.col("n") * WORD_SHARE >= tokens
    common_string = F.col("n") * BYTE_SHARE >= grams

    def collected(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        key, value = table.toArrow().sort_by("key").columns
        return key.to_numpy(), value.to_numpy()

    pairs, times = collected(strings.groupBy((F.col("key") % (1 << 16)).alias("key")).agg(F.sum("n")))  # 65,536 rows at most
    shorter = spark.sparkContext.broadcast(ByteModel(pairs.astype(np.uint32), times.astype(float), context=1))
    known_strings = _byte_chances(strings.filter(common_string).select("key", F.col("n").alias("rows")), strings, shorter)
    keys, times = collected(words.filter(common_word))  # ``WORD_SHARE`` rows at most, and ``BYTE_SHARE`` below
    common_strings, chances = collected(known_strings.select("key", "chance"))
    shipped = spark.sparkContext.broadcast((keys, np.log10(times + 1.0), common_strings.astype(np.uint32), chances))
    per_token = float(np.log10(tokens + kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs, common, chances = shipped.value
        for batch, texts in text_slices(batches):
            rows = []
            for text in texts:
                said = word_keys(text)
                at, known = ByteModel._find(frequent, said)
                base = float(logs[at[known]].sum()) - len(said) * per_token
                grams = byte_grams(text)
                place, found = ByteModel._find(common, grams)
                others, times = np.unique(grams[~found], return_counts=True)
                rows.append(
                    (len(said), int(known.sum()), base, float(chances[place[found]].sum()), said[~known], others.astype(np.int64), times)
                )
            columns = zip(*rows, strict=True)
            longs = pa.list_(pa.int64())
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), longs, longs, longs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare", "key", "times"],
            )

    scored = stored(
        "scored",
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
            score,
            "doc_id bigint, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
            "rare array<bigint>, key array<bigint>, times array<bigint>",
        ),
    )
    # Words that training never saw add nothing, so only counted ones matter here.
    rare_words = scored.select("row", F.explode("rare").alias("key")).join(words.filter(~common_word), "key")
    # Strings that it never saw do: their bytes are predicted from shorter contexts.
    rare_strings = scored.select("row", F.inline(F.arrays_zip("key", "times")))
    asked = rare_strings.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    rare_strings = join_results(rare_strings, stored("chances", _byte_chances(asked, strings, shorter)), "key", "rows")
    more = (
        rare_words.select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("bytes"))
        .unionByName(
            rare_strings.select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), (F.col("times") * F.col("chance")).alias("bytes"))
        )
        .groupBy("row")
        .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("bytes").alias("more_score"))
    )
    return scored.drop("rare", "key", "times").join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def held_out_scores(docs: DataFrame, folds: int = 7) -> DataFrame:
    """Scores of all documents with ``held_out``, learned without the third of ``folds`` folds."""
    fold = id_bucket(F.col("doc_id"), folds)
    scored = score_documents(docs, docs.filter(fold != 2))
    return scored.select("doc_id", (fold == 2).alias("held_out"), *scored.columns[1:])
