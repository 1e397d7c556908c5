"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from loanscope.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def lowered(text):
    return (text or "").encode().lower()


def test_marks_match_plain_grouping(odd_docs, odd_texts):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[lowered(text)].append(doc_id)
    want = []
    for doc_id, text in odd_texts:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        want.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(lowered(text)).hexdigest()))
    got = [tuple(r) for r in mark_exact_duplicates(odd_docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dropping_leaves_one_row_per_text(odd_docs, odd_texts):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [lowered(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {lowered(t) for _, t in odd_texts}


def test_group_larger_than_every_salt(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('t', id), 'Copy') AS text")
    rows = mark_exact_duplicates(docs, salts=4).filter("kept").collect()
    assert len(rows) == 1 + 1667
    assert {r.group_size for r in rows if r.doc_id % 3} == {3333}


def test_empty_table(no_docs):
    assert mark_exact_duplicates(no_docs).count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0
