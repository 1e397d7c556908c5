"""Quality rules: does a document's make-up diverge from that of its language?

Two histograms describe a document: how its characters fall into classes, and
how often the commonest words of the corpus's languages occur in it. Each language
with enough documents has the same histograms, averaged over them; its commonest
words are counted in all of its documents. A document is compared with every
language by the Jensen-Shannon distance, and it fails if it is far from all of
them. Short documents have unsteady histograms, so each comparison starts at a
least number of words. Plain counting rules (too short, too repetitive) come
first. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.text import WORD, text_or_empty
from loanscope.session import checkpoint_root

# A language is a reference if ``lang`` gives it to this many documents and to one in a thousand
# of all those with a language, so there are at most a thousand references.
LANGUAGE_DOCS, LANGUAGE_SHARE = 30, 0.001
# Share of a language's words from which a word is a common one: at most a hundred words each.
COMMON_SHARE = 0.01
# Words are first counted in this many groups per language.
WORD_GROUPS = 4_096

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Least words before a histogram is judged, and the largest distance that passes. Short texts
# stray further by chance, so a distance may exceed its limit by SLACK over the number of words.
CLASS_LEAST, CLASS_DISTANCE = 50, 0.125
COMMON_LEAST, COMMON_DISTANCE = 50, 0.17
SLACK = 10.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _removed(text: Column, pattern: str) -> Column:
    """Number of characters in the runs that match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice."""
    windows = F.transform(
        words,
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    in_order = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))

    def covered(s: Column) -> Column:
        same = lambda k, h: F.coalesce(F.get(s, k)["h"] == h, F.lit(False))
        twice = F.filter(s, lambda w, k: same(k - 1, w["h"]) | same(k + 1, w["h"]))
        return F.size(
            F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
        )

    return _let(in_order, covered)


def reference_languages(docs: DataFrame) -> list[str]:
    """Languages with enough documents to judge others by."""
    by_lang = docs.filter(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    all_docs = by_lang.agg(F.sum("n").alias("all"))
    enough = by_lang.join(all_docs, (F.col("n") >= LANGUAGE_DOCS) & (F.col("n") >= LANGUAGE_SHARE * F.col("all")))
    return sorted(r.lang for r in enough.select("lang").collect())


def common_words(docs: DataFrame, languages: list[str]) -> list[str]:
    """Words that make up at least ``COMMON_SHARE`` of the words of one of ``languages``.

    Nearly all distinct words are rare, so they are not all counted. A common word
    makes its group, dealt by a hash, at least as frequent as itself. Only words of
    such groups, at most a hundred per language, are counted one by one.
    """
    words = (
        docs.filter(F.col("lang").isin(languages))
        .select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
        .withColumn("group", F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)))
    )
    common = F.col("n") >= COMMON_SHARE * F.col("all")
    groups = (
        words.groupBy("lang", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("all", F.sum("n").over(Window.partitionBy("lang")))
        .filter(common)
        .select("lang", "group", "all")
    )
    counted = (
        words.join(F.broadcast(groups), ["lang", "group"])
        .groupBy("lang", "word", "all")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return sorted(r.word for r in counted.filter(common).select("word").distinct().collect())


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """Counts and histograms of every document: the base counts, ``classes`` and ``common``.

    ``common`` counts the words of the list of that name in order, then all others.
    """
    # One character stands for each common word while they are counted.
    signs = [chr(0x100 + i) for i in range(len(common))]
    text = F.col("_text")
    split = docs.select("doc_id", "lang", text_or_empty().alias("_text")).select(
        "*", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    listed = F.array(*[F.lit(w) for w in common]).cast("array<string>")
    codes = F.transform(
        F.filter("_words", lambda w: w.isin(common)),
        lambda w: F.substr(F.lit("".join(signs)), F.array_position(listed, w).cast("int"), F.lit(1)),
    )
    counted = split.select(
        "doc_id",
        "lang",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        _removed(text, r"[#*$%&|<>]+").cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
        _removed(text, r"\p{Lu}+").alias("_upper"),
        _removed(text, r"\p{N}+").alias("_digits"),
        _removed(text, r"[.,;:'\"?()\-]+").alias("_marks"),
        F.array_join(codes, "").alias("_codes"),
    )
    other = F.col("word_chars") - F.col("_upper") - F.col("_digits") - F.col("_marks") - F.col("n_symbols")
    return counted.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.array("_upper", "_digits", "_marks", "n_symbols", other).alias("classes"),
        F.array(
            *[(F.length("_codes") - F.length(F.replace("_codes", F.lit(c), F.lit("")))) for c in signs],
            F.col("n_words") - F.length("_codes"),
        ).alias("common"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return _let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""

    def side(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: side(a, b) + side(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: counts, distances, ``base_failed`` and ``kept``.

    ``class_distance`` and ``common_distance`` are those to the nearest language.
    Documents with too few words for a comparison pass it. So do those whose
    ``lang`` has too few documents to be a reference, and all if there is no
    reference. A null text has no words and fails.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    languages = reference_languages(docs)
    common = common_words(docs, languages)
    shares = (
        measure(docs, common)
        .withColumns({"base_failed": failed, "classes": _shares(F.col("classes")), "common": _shares(F.col("common"))})
        .checkpoint()
    )
    mean = lambda column, bins: F.array(*[F.avg(F.col(column)[i]) for i in range(bins)]).alias(column)
    references = (
        shares.filter(F.col("lang").isin(languages) & ~F.col("base_failed"))
        .groupBy("lang")
        .agg(mean("classes", 5), mean("common", len(common) + 1))
        .collect()  # a row per reference language
    )

    def nearest(column: str) -> Column:
        known = [F.array(*[F.lit(float(x)) for x in r[column]]) for r in references]
        if not known:
            return F.lit(0.0)
        return F.array_min(F.array(*[jensen_shannon(F.col(column), ref) for ref in known]))

    near = shares.withColumns({"class_distance": nearest("classes"), "common_distance": nearest("common")})
    excess = F.lit(SLACK) / F.greatest(F.col("n_words"), F.lit(1))
    like = ((F.col("n_words") < CLASS_LEAST) | (F.col("class_distance") <= CLASS_DISTANCE + excess)) & (
        (F.col("n_words") < COMMON_LEAST) | (F.col("common_distance") <= COMMON_DISTANCE + excess)
    )
    unknown = F.col("lang").isNotNull() & ~F.col("lang").isin(languages)
    return near.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (unknown | like)).alias("kept"),
        "class_distance",
        "common_distance",
    )
