"""Repeated passages against a plain search, and the suffix order against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from loanscope.llm import repeated_spans as rs


def brute_force(texts, span=rs.SPAN):
    seen = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - span + 1):
            if seen[t[i : i + span]] > 1:
                gone[i : i + span] = b"\1" * span
        runs = sum(b and (not i or not gone[i - 1]) for i, b in enumerate(gone))
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        yield len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"aaaaaaab", b"mississippi" * 5, bytes(range(256)) * 2])
def test_suffix_order(text):
    want = sorted(range(len(text)), key=lambda i: text[i:])
    assert rs.suffix_order(text, len(text)).tolist() == want


@pytest.mark.parametrize("sorted_bytes", [rs.SORTED_BYTES, 5_000])
def test_removal_matches_plain_search(spark, odd_texts, monkeypatch, sorted_bytes):
    monkeypatch.setattr(rs, "SORTED_BYTES", sorted_bytes)  # the smaller one deals keys out over parts
    rng = random.Random(3)
    prose = lambda n: " ".join(f"{rng.choice('abcdé')}{rng.randrange(10**6)}" for _ in range(n))
    common, exact = prose(60), prose(44)[:400]
    rows = [(i, t) for i, t in odd_texts if len(t or "") < 5000]
    rows += [(100 + k, prose(30) + common + prose(20)) for k in range(40)]
    rows += [(200, exact + "x"), (201, "y" + exact), (202, exact[1:] + "z"), (203, "q" * 900), (204, prose(300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = sorted((tuple(r)[:5] for r in rs.remove_repeated_spans(docs).collect()), key=repr)
    found = brute_force([(t or "").encode() for _, t in rows])
    assert got == sorted(((i, *f) for (i, _), f in zip(rows, found, strict=True)), key=repr)


def test_text_that_repeats_itself_makes_few_segments():
    """Its segments hold little more than the text, and no key in them is single."""
    for text in (b" " * 1_000_000, b"abcdefg" * 100_000, b" " * 402):
        keys, firsts, counts = rs.segments(text)
        assert firsts.tolist() == (np.cumsum(counts) - counts).tolist() and counts.sum() == len(text) - rs.SPAN + 1
        assert counts.sum() + len(counts) * rs.SPAN < 1.5 * len(text) + 2 * rs.SPAN
        assert min(Counter(keys.tolist()).values()) > 1


def test_kept_text_is_whole_where_nothing_repeats(spark):
    texts = {1: "é" + "".join(map(str, range(300))), 2: "short", 3: None, None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    cleaned = rs.remove_repeated_spans(docs)
    assert {r.doc_id: bytes(r.kept_text) for r in cleaned.collect()} == {i: (t or "").encode() for i, t in texts.items()}
    # The texts are read again only if asked for.
    joins = [t._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") for t in (cleaned, cleaned.drop("kept_text"))]
    assert joins == [2, 1]


def test_empty_table(no_docs):
    assert rs.remove_repeated_spans(no_docs).count() == 0
