"""Periodic runs against a search of every period and start."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from loanscope.llm.periodic_runs import find_runs, mark_runs, run_digests


def plain(words, repeats=4, min_words=6):
    """Runs by definition: every period, every longest stretch, smallest period only."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(min_words, repeats * period) and (start, length) not in found:
                found[start, length] = period
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_random_texts_with_repeats():
    rng = random.Random(3)
    for _ in range(1500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):  # made-up periodic stretches, also one inside another
            at, period = rng.randint(0, len(words)), rng.randint(1, 7)
            words[at:at] = (words[at : at + period] or [9]) * rng.randint(2, 6)
        assert find_runs(np.array(words, np.int64)) == plain(words), words


def test_other_limits():
    rng = random.Random(4)
    for _ in range(300):
        words = rng.choices(range(2), k=rng.randint(0, 40))
        for repeats, least in ((2, 2), (2, 5), (3, 1), (5, 20)):
            assert find_runs(np.array(words, np.int64), repeats, least) == plain(words, repeats, least)


def test_documents(odd_docs, odd_texts):
    want = []
    for doc_id, text in odd_texts:
        words = (text or "").encode().split()
        runs = plain(words) if len(words) < 1000 else [(0, len(words), 1)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        rest = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        row = (*best, best[1] * 1000 // best[2]) if best else (None,) * 4
        want.append((doc_id, len(runs), *row, hashlib.sha256(lines).hexdigest(), hashlib.sha256(rest).hexdigest()))
    assert sorted(map(tuple, run_digests(odd_docs).collect()), key=repr) == sorted(want, key=repr)


def test_collapsed_text(spark):
    docs = spark.createDataFrame([(1, "so " + "ha ho " * 9 + "ha end")], "doc_id bigint, text string")
    (row,) = mark_runs(docs).collect()
    assert row.runs == [(1, 19, 2)] and row.collapsed == "so ha ho end"


def test_empty_table(no_docs):
    assert run_digests(no_docs).count() == 0
