"""Runs of words that repeat with a short period, found in each document's suffixes.

A run is a stretch of words that equals itself moved by ``period`` words, with no longer
stretch around it doing so. Moving it onto itself gives two equal passages that overlap.
They are a maximal pair: the words before them differ, and so do the words after.

1. A document's suffixes are sorted by prefix doubling, and neighbours' common prefixes
   are read off the ranks of each doubling.
2. The common prefixes form a tree of intervals: the suffixes of one interval share their
   first ``shared`` words. It is walked from the bottom up. An interval's list holds where
   its suffixes start, in order, each with the class of the word on its left.
3. Where intervals join, starts next to each other that come from different ones are equal
   for exactly ``shared`` words. If their left classes differ too, they are a maximal pair;
   if they also lie close enough for that length, they are a run, with no need to extend
   anything. A run shows up for multiples of its period as well; the smallest counts.

Documents in which no five words occur twice have no run and are passed over.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import text_slices

# A run repeats its period this often and has at least this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _repeats_words(ids: np.ndarray, words: int) -> bool:
    """Whether some ``words`` words may occur twice; never false when they do."""
    size = len(ids) - words + 1
    if size < 2:
        return False
    mixed = np.zeros(size, np.uint64)
    for i in range(words):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + size].astype(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and how many words each shares with the one before it."""
    size = len(ids)
    order = np.argsort(ids, kind="stable")
    levels = []
    step = 1
    key = ids.astype(np.int64)
    while True:
        # Equal keys share a rank; place ``size`` stands for the text's end.
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(size + 1, np.int32)
        rank[order], rank[size] = new, -1
        levels.append(rank)
        if new[-1] == size - 1:
            break
        next_rank = rank[np.minimum(np.arange(size) + step, size)]
        key = rank[:size].astype(np.int64) * (size + 1) + next_rank + 1
        order = np.argsort(key, kind="stable")
        step *= 2
    shared = np.zeros(size, np.int64)
    one, two = order[:-1], order[1:]
    for level in range(len(levels) - 1, -1, -1):
        at = shared[1:]
        same = levels[level][np.minimum(one + at, size)] == levels[level][np.minimum(two + at, size)]
        shared[1:] += np.where(same & (one + at < size) & (two + at < size), 1 << level, 0)
    return order, shared


def find_runs(ids: np.ndarray, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    ``ids`` has one number per word, equal for equal words. A run is at least
    ``max(min_words, repeats * period)`` words long; ``repeats`` is 2 or more.
    """
    least = max(min_words - max(1, min_words // repeats), 1)
    if not _repeats_words(ids, least):
        return []
    order, shared = _sorted_suffixes(ids)
    left = [-1, *ids.tolist()]  # the class of the word before each start
    runs: dict[tuple[int, int], int] = {}

    def join(one: list[int], two: list[int], depth: int) -> list[int]:
        """Both lists as one; closely placed starts from different lists are checked for a run."""
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for start in small:
            at = bisect_left(large, start)
            for other in large[max(at - 1, 0) : at + 1]:
                period = abs(start - other)
                length = depth + period
                if length >= repeats * period and length >= min_words and left[start] != left[other]:
                    key = min(start, other), length
                    runs[key] = min(runs.get(key, period), period)
        if len(small) * 8 > len(large):
            return sorted(large + small)
        for start in small:
            insort(large, start)
        return large

    # Intervals still open, from the outermost: words shared, and starts in order.
    open_intervals: list[tuple[int, list[int]]] = []
    for start, depth in zip(order.tolist(), np.append(shared[1:], 0).tolist()):
        # ``depth`` is what this suffix shares with the next one.
        held = [start]
        while open_intervals and open_intervals[-1][0] >= max(depth, least):
            above, starts = open_intervals.pop()
            held = join(starts, held, above)
        if depth >= least:
            open_intervals.append((depth, held))
        else:
            open_intervals.clear()
    return sorted((start, length, period) for (start, length), period in runs.items())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` less those that a run repeats, joined by spaces."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def mark_runs(docs: DataFrame, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists start, length and period in words, by start and period.
    ``collapsed`` is the document with every run cut to its first period, its words
    joined by spaces. Texts are taken whole; a null text is empty and has no run.
    Repeated rows stay, other columns are ignored, and an empty table gives an empty
    result.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            runs, rest = [], []
            for text in texts:
                words = text.split()
                known: dict[bytes, int] = {}
                ids = np.fromiter(map(known.setdefault, words, count()), np.int64, len(words))
                found = find_runs(ids, repeats, min_words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                rest.append(_collapse(words, found).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(runs, kind), pa.array(rest, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(mark, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and digests of all runs and of the rest.

    The most repeated run has the greatest length for its period; ties go to the smaller
    start, then to the smaller period.
    """

    def order(one, two):
        # Lengths over periods, compared without rounding.
        left, right = one.length * two.period, two.length * one.period
        return (
            F.when(left != right, F.when(left > right, -1).otherwise(1))
            .when(one.start != two.start, F.when(one.start < two.start, -1).otherwise(1))
            .otherwise(F.when(one.period < two.period, -1).when(one.period > two.period, 1).otherwise(0))
        )

    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return mark_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.floor(best.length * 1000 / best.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
