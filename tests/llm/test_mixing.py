"""Source targets, passes and samples of the mix."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanscope.llm.mixing import draw_mix, mix_sources, source_targets


def test_targets_stop_at_twice_the_size_and_share_the_excess(spark):
    sizes = [("a", 100), ("b", 1000), (None, 500), ("c", 0)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size bigint")).collect()}
    # Weights a 3, b 1, c 2, null 3 share 2400 words; a stops at 200 and null at 1000.
    assert got == {"a": 200.0, "b": pytest.approx(1200.0), "c": 0.0, None: 1000.0}


def test_taken_words_meet_the_targets(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('w ', cast(id % 50 as int)) AS text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) AS source"
    )
    source = {r.doc_id: r.source for r in docs.collect()}
    first, again = mix_sources(docs).collect(), mix_sources(docs.repartition(7)).collect()
    assert sorted(first) == sorted(again)
    taken, target = defaultdict(int), {}
    for r in first:
        assert r.size == r.doc_id % 50 and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for name, words in target.items():
        assert abs(taken[name] - words) <= 1
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in first))


def test_drawn_documents_repeat_as_often_as_taken(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + cast(id % 9 as int)) AS text", "concat('s', id % 2) AS source", "id AS mix_id"
    )
    taken = {r.doc_id: int(r.taken / r.size + 0.5) for r in mix_sources(docs).collect()}
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert Counter(r.doc_id for r in rows) == Counter({i: n for i, n in taken.items() if n})
    assert all(r.mix_id == r.doc_id for r in rows)


def test_sample_prefers_documents_of_higher_weight(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two three' AS text", "'s' AS source", "id % 2 AS good")
    rows = mix_sources(docs, volume=0.5, quality=F.col("good") * 0.9 + 0.1).collect()
    good = sum(r.taken for r in rows if r.doc_id % 2)
    assert abs(sum(r.taken for r in rows) - 6000) <= 1
    # With weights 1 and 0.1 a share 1-x and 1-x**0.1 is drawn; half of all in sum gives x = 0.165.
    assert good / 6000 == pytest.approx(0.835, abs=0.03)


def test_odd_rows_and_empty_table(odd_docs, odd_texts, no_docs):
    got = sorted((r.doc_id or 0, r.size) for r in mix_sources(odd_docs).collect())
    assert got == sorted((i or 0, len((t or "").encode().split())) for i, t in odd_texts)
    assert mix_sources(no_docs).count() == 0 and draw_mix(no_docs).count() == 0
