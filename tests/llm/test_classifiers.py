"""Held-out accuracy of the quality and language models, and their odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanscope.llm import language
from loanscope.llm.language import UNKNOWN, held_out_languages, identify_languages, keep_identified, learn_languages
from loanscope.llm.quality_model import held_out_quality
from loanscope.llm.text import read_corpus_table


def test_quality_held_out(spark, sf_small):
    docs, labels = (read_corpus_table(spark, sf_small, t) for t in ("documents", "labels"))
    rows = held_out_quality(docs, labels).filter("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality]
    bad = [1 - r.predicted for r in rows if not r.quality]
    assert sum(good) >= 0.95 * len(good) and sum(bad) >= 0.6 * len(bad)


def test_languages_held_out(spark, sf_small):
    docs = read_corpus_table(spark, sf_small, "documents")
    rows = held_out_languages(docs).filter("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark, odd_docs, odd_texts, no_docs, sf_small):
    labels = spark.createDataFrame([(4, 1), (8, 0), (8, 0), (None, 1), (12, None)], "doc_id bigint, quality int")
    scored = held_out_quality(odd_docs, labels).collect()
    assert len(scored) == len(odd_texts) and all(0 <= r.score <= 1 for r in scored)
    assert held_out_quality(no_docs, labels).count() == 0

    unlabelled = held_out_languages(no_docs)
    assert unlabelled.count() == 0
    found = {r.doc_id: r for r in held_out_languages(odd_docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 10)] == [UNKNOWN] * 3 + [found[10].lang_pred]
    model = learn_languages(read_corpus_table(spark, sf_small, "documents"))
    kept = keep_identified(odd_docs, model)
    want = sum(any(c.isalpha() for c in t or "") for _, t in odd_texts)
    assert kept.columns == odd_docs.columns and kept.count() == want


def test_small_language_is_learned_beside_a_large_one(spark):
    # Made-up words: 3,000 texts of one language, each with words of its own, and 3 of another.
    large = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', 'the', 'of', translate(sha2(string(id), 512), '0123456789', ' ghijk lmn')) AS text", "'aa' AS lang")
    small = spark.range(3).selectExpr("-1 - id AS doc_id", "'kuusi vuotta yöllä hyvää' AS text", "'bb' AS lang")
    model = learn_languages(large.unionByName(small), training_docs=300)
    asked = spark.createDataFrame([(1, "vuotta hyvää"), (2, "yöllä kuusia"), (3, "the of the")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == {1: "bb", 2: "bb", 3: "aa"}


def test_all_documents_stay_when_no_language_is_known(odd_docs, odd_texts):
    unmarked = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_identified(unmarked, learn_languages(unmarked)).count() == len(odd_texts)


def test_unknown_words_are_scored_together_from_their_longest_ngrams(monkeypatch):
    # Made-up counts of one word and some n-grams in two languages.
    words = {"ab": {"aa": 9, "bb": 1}}
    ngrams = {" ": {"aa": 50}, "kuus": {"bb": 4}, "uusi": {"aa": 1, "bb": 3}, "k": {"aa": 7}, "o": {"aa": 2, "bb": 5}}
    fills, fill = [], language._Scorer._fill_rows
    monkeypatch.setattr(language._Scorer, "_fill_rows", lambda self: fills.append(len(self._sizes)) or fill(self))
    scorer = language._Scorer({"words": words, "ngrams": ngrams, "langs": ["aa", "bb"]})

    def logs(terms, term, lang):
        total = sum(by.get(lang, 0) + 0.5 for by in terms.values())
        return math.log((terms[term].get(lang, 0) + 0.5) / total)

    def likelihood(lang):
        kuusi = (logs(ngrams, "kuus", lang) + logs(ngrams, "uusi", lang)) / 2
        oko = (2 * logs(ngrams, "o", lang) + logs(ngrams, "k", lang)) / 3
        return logs(words, "ab", lang) + 2 * kuusi + oko  # no n-gram of "xyz" is known

    aa, bb = math.exp(likelihood("aa")), math.exp(likelihood("bb"))
    for _ in range(2):
        lang, share = scorer.predict("Kuusi ab 12 oko xyz kuusi")
        assert lang == "bb" and share == pytest.approx(bb / (aa + bb))
    assert fills == [3]
    assert scorer.predict("xyz") == ("aa", 0.5)
