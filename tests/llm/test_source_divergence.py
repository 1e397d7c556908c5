"""Distances between sources against plain Python, and the same rules in SQL on given documents."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import duckdb

from loanscope.llm.jobs import source_audit
from loanscope.llm.source_divergence import audit_sources
from loanscope.llm.source_divergence_sql import SOURCE_AUDIT_SQL

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs, top_terms):
    """The audit by its definition, over (text, lang, source) rows."""
    n, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = TERM.findall(lower)
        groups.add((lang, source))
        n[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang, source in groups:
        kept = [t for t, d in docs[lang].items() if d >= min_docs]
        others = sorted(s for la, s in groups if la == lang)

        def share(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        mine, whole = share(n[lang, source]), share(sum((n[lang, s] for s in others), Counter()))
        pairs = []
        for other in others:
            if other != source:
                theirs = share(n[lang, other])
                pairs.append((-sum(abs(mine[t] - theirs[t]) for t in kept), other))
        terms = [(whole[t] - mine[t], t) for t in kept if n[lang, source][t] and mine[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            out += [(lang, source, part, item, -v, rank + 1) for rank, (v, item) in enumerate(found)]
    return sorted(out)


def test_audit_by_definition(spark, odd_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert sorted(map(tuple, audit_sources(odd_docs, min_docs=2, top_terms=3).collect())) == plain(rows, 2, 3)


def test_many_terms_and_silent_sources(spark):
    """Terms spread over several 64-bit words, with a source that has none of them."""
    rows = [(" ".join(f"w{'x' * (i % k)}{chr(97 + i % 26)}" for i in range(40 * k)), "en", f"s{k % 4}") for k in range(2, 30)]
    rows += [("123 456", "en", "silent"), (None, "xx", "alone"), (None, "xx", "pair")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, audit_sources(docs, min_docs=3, top_terms=5).collect())) == plain(rows, 3, 5)


def test_matches_sql(spark, sf_small):
    db = duckdb.connect()
    db.execute(f"create view documents as select * from '{os.path.join(sf_small, 'documents.parquet')}'")
    want = db.execute(SOURCE_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, source_audit(spark, sf_small).collect())) == sorted(want)
    assert any(row[2] == "term" for row in want)


def test_empty_table(no_docs):
    assert audit_sources(no_docs).count() == 0
