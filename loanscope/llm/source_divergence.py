"""How far the sources of each language differ in their use of terms.

Every (lang, source) group gives each kept term of its language a smoothed share of
its occurrences, in billionths. The share depends only on how often the term occurs in
the group, so terms with one count share one value. Terms are therefore stored as
bitmaps: for each group and count, 64-bit words in which a term's place is set. ANDing
two groups' bitmaps and counting bits tells how many terms occur ``a`` times here and
``b`` times there. Each such joint cell is weighed once by how much the shares differ.
Cells with a count of zero need no bitmap: they are what the others leave of the
group's terms, and of all terms.

Terms are numbered by falling frequency, so the terms of one word have similar counts
and few bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.text import ascii_lower, text_or_empty
from loanscope.session import checkpoint_root

# Runs of ASCII letters and of any character beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30
TOP_TERMS = 50
# Share of a term with `n` occurrences, in a group with `size` occurrences of its language's `terms` kept terms.
SHARE = "1 + (1000000000BD * (n + 5)) div nullif(size + 5 * terms, 0)"


def count_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, term, n, lang_n`` of each language's terms that occur in ``min_docs`` of its documents.

    ``n`` counts the source's occurrences, at least one, and ``lang_n`` those of the whole language.
    """
    found = docs.select(
        text_or_empty("lang").alias("lang"),
        text_or_empty("source").alias("source"),
        F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(TERM), 0).alias("found"),
    )
    # Each document lists its terms twice: every occurrence, and each term once.
    listed = found.select(
        "lang",
        "source",
        F.stack(F.lit(2), "found", F.lit(1), F.lit(0), F.array_distinct("found"), F.lit(0), F.lit(1)).alias("all", "n", "docs"),
    ).select("lang", "source", F.explode("all").alias("term"), "n", "docs")
    counts = listed.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("lang_n", F.sum("n").over(term))
        .withColumn("docs", F.sum("docs").over(term))
        .filter(F.col("docs") >= min_docs)
        .drop("docs")
    )


def _bitmaps(counts: DataFrame) -> DataFrame:
    """``lang, source, n, word, bits``: the terms that occur ``n`` times in a group, as 64-bit words."""
    terms = counts.select("lang", "term", "lang_n").distinct().orderBy("lang", F.desc("lang_n"), "term")
    # A term keeps its number because the numbered table is stored before use.
    numbered = terms.select("lang", "term", F.monotonically_increasing_id().alias("place")).checkpoint()
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    return (
        counts.join(numbered, ["lang", "term"])
        .groupBy("lang", "source", "n", F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )


def _gap(a: str, b: str) -> Column:
    return F.abs(F.col(a) - F.col(b))


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both directions.

    ``value`` sums over the kept terms how much the two shares differ. ``groups`` has
    ``lang, source, size, terms, zero``, the last being the share of an absent term.
    """
    levels = _bitmaps(counts).join(groups, ["lang", "source"]).withColumn("share", F.expr(SHARE)).checkpoint()
    side = lambda df, mark: df.select("lang", *(F.col(c).alias(c + mark) for c in df.columns if c != "lang"))

    # Every term as if absent from both groups,
    one, two = side(groups.select("lang", "source", "terms", "zero"), "_1"), side(groups.select("lang", "source", "zero"), "_2")
    absent = one.join(two, "lang").filter("source_1 < source_2").select(
        "lang", "source_1", "source_2", (F.coalesce(_gap("zero_1", "zero_2"), F.lit(0)) * F.col("terms_1")).alias("part")
    )
    # then each group's own terms as if absent from the other only,
    sizes = levels.groupBy("lang", "source", "zero", "share").agg(F.sum(F.bit_count("bits")).alias("held"))
    alone = side(sizes, "_1").join(two, "lang").filter("source_1 != source_2").select(
        "lang",
        F.least("source_1", "source_2").alias("source_1"),
        F.greatest("source_1", "source_2").alias("source_2"),
        (F.col("held_1") * (_gap("share_1", "zero_2") - _gap("zero_1", "zero_2"))).alias("part"),
    )
    # and last the terms that both have.
    shared = F.col("bits_1").bitwiseAND(F.col("bits_2"))
    words = levels.select("lang", "word", "source", "zero", "share", "bits")
    both = (
        side(words, "_1")
        .withColumnRenamed("word_1", "word")
        .join(side(words, "_2").withColumnRenamed("word_2", "word"), ["lang", "word"])
        .filter((F.col("source_1") < F.col("source_2")) & (shared != 0))
        .select(
            "lang",
            "source_1",
            "source_2",
            (
                F.bit_count(shared)
                * (_gap("share_1", "share_2") - _gap("share_1", "zero_2") - _gap("zero_1", "share_2") + _gap("zero_1", "zero_2"))
            ).alias("part"),
        )
    )
    summed = [df.groupBy("lang", "source_1", "source_2").agg(F.sum("part").alias("part")) for df in (alone, both)]
    pairs = (
        absent.unionByName(summed[0])
        .unionByName(summed[1])
        .groupBy("lang", "source_1", "source_2")
        .agg(F.sum("part").alias("value"))
    )
    return pairs.select(
        "lang", F.stack(F.lit(2), "source_1", "source_2", "source_2", "source_1").alias("source", "item"), "value"
    )


def overused_terms(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value``: terms with a higher share in a source than in its whole language."""
    whole = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"))
    share_there = F.expr(SHARE.replace("(n +", "(lang_n +").replace("size +", "lang_size +"))
    return (
        counts.join(groups, ["lang", "source"])
        .join(whole, "lang")
        .select("lang", "source", F.col("term").alias("item"), (F.expr(SHARE) - share_there).alias("value"))
        .filter("value > 0")
    )


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: each source against the others of its language.

    Part ``pair`` lists every other source with the distance to it, part ``term`` the
    ``top_terms`` terms that the source uses most above its language's share. Rank 1 is the
    largest value, ties by item. Null text, language and source count as empty, repeated
    rows as documents of their own, and an empty table gives an empty result. A language
    without a kept term has distances of 0. Columns other than the three are ignored.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_terms(docs, min_docs).checkpoint()
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = (
        docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"))
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .na.fill(0, ["size", "terms"])
        .withColumn("zero", F.expr(SHARE.replace("n + 5", "5")))
        .checkpoint()
    )
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(groups, counts).withColumn("rank", F.row_number().over(place))
    top = overused_terms(groups, counts).withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= top_terms)
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(top, "term"))
