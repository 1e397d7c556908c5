"""Language-model scores: word counts by hand, and byte probabilities that sum to one."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from loanscope.llm import language_model as lm


def test_probabilities_of_all_next_bytes_sum_to_one():
    text = b"abracadabra, the cat sat on the mat; the rat ran"
    grams, counts = np.unique(lm.byte_grams(text), return_counts=True)
    model = lm.ByteModel(grams, counts)
    for context in (b"the", b"xat", b"zzz", b"abr", b"\0\0\0"):
        strings = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        assert (10 ** model._partial_match(strings)).sum() == pytest.approx(1.0)
    assert model.score(b"the cat ran") > model.score(b"eht tac nar") > model.score(b"\xff" * 11)


@pytest.mark.parametrize("share", [lm.WORD_SHARE, 20])
def test_base_scores_match_plain_counts(spark, odd_docs, odd_texts, monkeypatch, share):
    monkeypatch.setattr(lm, "WORD_SHARE", share)  # the smaller one makes most words rare
    tokens = [(*(t or "").encode().lower().split(), None) for _, t in odd_texts]
    counts = Counter(w for t, (i, _) in zip(tokens, odd_texts, strict=True) if i == 4 or i == 8 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    rows = lm.score_documents(odd_docs, odd_docs.filter("doc_id IN (4, 8)")).collect()
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    want = sorted(
        (i or 0, len(t), sum(counts[w] > 0 for w in t), total, round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 6))
        for t, (i, _) in zip(tokens, odd_texts, strict=True)
    )
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


@pytest.mark.parametrize("share", [lm.BYTE_SHARE, 50])
def test_scores_use_every_counted_string(spark, odd_docs, odd_texts, monkeypatch, share):
    monkeypatch.setattr(lm, "BYTE_SHARE", share)  # the smaller one makes most strings rare
    seen = np.concatenate([lm.byte_grams((t or "").encode()) for i, t in odd_texts if i in (4, 7, 8)])
    model = lm.ByteModel(*np.unique(seen, return_counts=True))
    rows = lm.score_documents(odd_docs, odd_docs.filter("doc_id IN (4, 7, 8)")).collect()
    got = sorted((r.doc_id or 0, r.score) for r in rows)
    want = sorted((i or 0, model.score((t or "").encode())) for i, t in odd_texts)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want])


def test_empty_tables(odd_docs, odd_texts, no_docs):
    assert lm.held_out_scores(no_docs).count() == 0
    assert lm.score_documents(odd_docs, no_docs).count() == len(odd_texts)
