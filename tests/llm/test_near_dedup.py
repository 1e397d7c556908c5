"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanscope.llm import near_dedup
from loanscope.llm.near_dedup import connected, drop_near_duplicates, far_limit, find_near_duplicates, shingles, signature


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    """Smallest id that links reach, for each id."""
    sets = [(i, shingle_set(t, size)) for i, t in rows if i is not None]
    component = {i: i for i, _ in sets}
    moved = True
    links = [
        (a, b)
        for n, (a, x) in enumerate(sets)
        for b, y in sets[:n]
        if x and y and (a == b or 100 * len(x & y) >= 80 * len(x | y))
    ]
    while moved:
        moved = False
        for a, b in links:
            low = min(component[a], component[b])
            moved |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, odd_texts, size):
    rng = random.Random(5)
    rows = list(odd_texts)
    for group in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 200]))]
        for k in range(10):
            base = edited(base, k % 4 * len(base) // 100 + (k == 5), rng)  # drifts, so links form chains
            rows.append((1000 + group * 10 + k, " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    want = brute_force(rows, size)
    got = find_near_duplicates(docs, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    sizes = {i: len(shingle_set(t, size)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in got if r.doc_id is not None)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_dropping_keeps_one_of_each_component(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 3, 4, 7, 9}
    assert find_near_duplicates(no_docs).count() == 0


def test_scattered_edits_are_no_near_copy_unless_word_pairs_are_compared(spark):
    words = [f"w{k}" for k in range(100)]
    changed = [f"new{k}" if k % 20 == 10 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id bigint, text string")
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {1, 2}
    assert {r.doc_id for r in drop_near_duplicates(docs, words=2).collect()} == {1}


def test_edited_copies_are_linked_through_their_common_text(spark, monkeypatch):
    """Made-up copies that resemble only the text they come from need no second search, whatever their ids."""
    base = [f"w{k}" for k in range(150)]
    rows = [(60, " ".join(base))]
    for k in range(60):
        rows.append((k, " ".join(f"new{k}" if at in (k + 5, k + 75) else w for at, w in enumerate(base))))
    searches = []
    monkeypatch.setattr(near_dedup, "connected", lambda links: searches.append(1) or connected(links))
    got = find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 61
    assert len(searches) == 1


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    rows = connected(links).collect()
    assert len(rows) == 300 and {r.component for r in rows} == {0}


def sketch(found):
    return signature(found)[1].view(np.uint64)


@pytest.mark.parametrize("size", [9, 45, 180, 900, 4500, 45_000])
def test_sketches_keep_pairs_at_the_limit(size):
    """Sets that share exactly 80 % of their union stay below the sketch limit."""
    rng = np.random.default_rng(size)
    for _ in range(60):
        union = np.unique(rng.integers(0, 1 << 64, size * 10 // 9, np.uint64))
        apart = rng.permutation(len(union))[: len(union) // 5]
        of_a = rng.random(len(apart)) < rng.random()
        a, b = np.delete(union, apart[of_a]), np.delete(union, apart[~of_a])
        assert np.bitwise_count(sketch(a) ^ sketch(b)).sum() <= far_limit(len(a) + len(b), np)


def test_sketches_tell_most_pairs_short_of_the_limit_apart():
    """Of 600 made-up texts that are 73 % alike on average, less than half of the pairs need a full comparison."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    sets = [shingles(" ".join(edited(base, rng.choice((2, 3)), rng)).encode()) for _ in range(600)]
    sketches = np.array([sketch(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    near = sum(
        int((np.bitwise_count(sketches[i] ^ sketches[:i]).sum(axis=1) <= far_limit(sizes[i] + sizes[:i], np)).sum())
        for i in range(1, 600)
    )
    alike = np.mean([len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in zip(sets, sets[1:], strict=False)])
    assert 0.68 < alike < 0.78 and near < 600 * 599 / 4, (alike, near)
