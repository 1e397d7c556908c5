"""Quality rules: exact counts against plain Python, and verdicts on made-up junk."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from loanscope.llm import quality_rules
from loanscope.llm.quality_rules import common_words, judge_quality, reference_languages


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(inside),
        failed,
    )


def test_counts_match_plain_python(odd_docs, odd_texts):
    got = [tuple(r)[:7] for r in judge_quality(odd_docs).collect()]
    assert sorted(got, key=repr) == sorted([(i, *counts(t)) for i, t in odd_texts], key=repr)


def test_prose_is_kept_and_junk_is_not(spark):
    def word(i, j):
        if j % 3 == i % 3:
            return ("the", "of", "to")[j // 3 % 3]
        return f"leaf{chr(97 + j % 26)}{chr(97 + j * i % 26)}{chr(97 + j // 26)}"

    made = [(i, " ".join(word(i, j) for j in range(300)), "en") for i in range(1, 30)]
    junk = [
        (100, " ".join(w.upper() + "!!" for w in made[3][1].split()), "en"),
        (101, " ".join(w + "$$$$" for w in made[4][1].split()), None),
    ]
    docs = spark.createDataFrame(made + junk, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in judge_quality(docs).collect() if r.kept}
    assert kept == set(range(1, 30))


def shares(counts):
    return [n / sum(counts) for n in counts]


def distance(p, q):
    half = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    terms = [x * math.log2(x / m) for side in (p, q) for x, m in zip(side, half, strict=True) if x > 0]
    return math.sqrt(max(0.0, sum(terms) / 2))


def histograms(text, common):
    """Shares of character classes and of common words, the last bin of each being the rest."""
    words = text.split()
    classes = [
        sum(c.isupper() for c in text),
        sum(c.isdigit() for c in text),
        sum(c in ".,;:'\"?()-" for c in text),
        sum(c in "#*$%&|<>" for c in text),
    ]
    listed = [words.count(w) for w in common]
    return (
        shares([*classes, sum(map(len, words)) - sum(classes)]),
        shares([*listed, len(words) - sum(listed)]),
    )


def test_distances_match_plain_python(spark):
    # Made-up texts of two languages: two frequent words each, and rare ones that differ from text to text.
    def text(i, often):
        rare = [f"{often[0]}{i}x{j}" for j in range(60)]
        return " ".join(w for j, r in enumerate(rare) for w in (r.title(), often[(i + j) % 2], "a-b," * (j % 3 == 0)) if w)

    said = {"xx": ("ab", "cd"), "yy": ("ef", "gh")}
    rows = [(n * 100 + i, text(i, often), lang) for n, (lang, often) in enumerate(said.items()) for i in range(30 + n)]
    rows += [(900, "zebra apple ab the fox " + text(7, ("new", "old")), None), (901, text(8, ("new", "old")), "zz")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")

    assert reference_languages(docs) == ["xx", "yy"]
    common = common_words(docs, ["xx", "yy"])
    assert common == ["a-b,", "ab", "cd", "ef", "gh"]

    made = {i: histograms(t, common) for i, t, _ in rows}
    means = [
        [[sum(x) / len(x) for x in zip(*(made[i][k] for i, _, of in rows if of == lang), strict=True)] for k in (0, 1)]
        for lang in said
    ]
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, found in made.items():
        nearest = [min(distance(found[k], mean[k]) for mean in means) for k in (0, 1)]
        assert [got[i].class_distance, got[i].common_distance] == pytest.approx(nearest, abs=1e-6)
    assert not got[900].kept  # of no known language, and not marked as of another
    assert got[901].kept  # a language with too few documents to compare with


@pytest.mark.parametrize("groups", [1, 4_096])
def test_common_words_are_found_without_counting_rare_ones(spark, monkeypatch, groups):
    # Made-up texts: one word just common enough, one just too rare, and rare ones; a null text and a repeated row.
    rare = " ".join(f"w{i}" for i in range(970))
    rows = [
        (1, f"{'edge ' * 10}{'below ' * 9}{'often ' * 11}{rare}", "xx"),
        (2, None, "xx"),
        (3, "below edge", "yy"),
        (3, "below edge", "yy"),
        (4, "other words", None),
        (5, "more words", "zz"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    monkeypatch.setattr(quality_rules, "WORD_GROUPS", groups)
    plans, frame = [], type(docs)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: plans.append(df._jdf.queryExecution().toString()) or collect(df))
    assert common_words(docs, ["xx"]) == ["edge", "often"]
    assert common_words(docs, ["xx", "yy"]) == ["below", "edge", "often"]
    assert common_words(docs, []) == []
    assert "BroadcastHashJoin [lang" in plans[0]


def test_empty_table(no_docs):
    assert judge_quality(no_docs).count() == 0
