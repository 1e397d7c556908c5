"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over a source come first; what is
left of the budget is filled by a weighted sample of its documents, drawn by
the exponential-key method: each document gets ``-ln(u) / weight`` for a uniform
``u``, and documents are taken in increasing order of that key until their
running word count meets the budget. ``u`` is a hash of the document, so reruns
agree.

The running count never gathers a source in one task: keys are cut into narrow
intervals, words are summed per interval, and only documents within one interval
are sorted together. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.text import count_words, text_or_empty, unused_name
from loanscope.operators.ranking import ranked_within
from loanscope.session import checkpoint_root

WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MOST_PASSES = 2
# Documents sorted together when a source is sampled, on average.
INTERVAL_DOCS = 500

SYMBOLS = "#*$%&|<>!"


def quality_weight(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: falls with the share of symbols among the characters."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.lit(4.0) * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME, passes: int = MOST_PASSES
) -> DataFrame:
    """``sources`` (``source, source_size``) with its ``target`` in words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``volume`` times all words. A target stops at ``passes`` times its source's
    size; the excess is shared again by weight among the others.
    """
    ranked = ranked_within(sources, [], [F.col("source").asc_nulls_last()])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rated = ranked.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("_w"),
        (F.col("source_size") * passes).cast("double").alias("_most"),
    ).checkpoint()
    total = volume * float(rated.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:  # each turn fills at least one more source, or ends
        filled = F.col("_most") <= F.col("_w") * level
        row = rated.agg(
            F.count_if(filled).alias("n"),
            F.sum(F.when(filled, F.col("_most")).otherwise(0.0)).alias("held"),
            F.sum(F.when(~filled, F.col("_w")).otherwise(0.0)).alias("open"),
        ).first()
        if row["n"] == full or not row["open"]:
            break
        full, level = row["n"], (total - row["held"]) / row["open"]
    return rated.select(
        "source", "source_size", F.least(F.col("_most"), F.col("_w") * F.lit(level)).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    volume: float = VOLUME,
    passes: int = MOST_PASSES,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``quality`` is the sampling weight of a document, an expression of the columns
    of ``docs`` such as a classifier's score; by default ``quality_weight`` of the
    text. Weights that are null or not positive count as very small.

    ``size`` counts the document's words (0 for a null text), ``taken`` the words
    that the mix takes from it, repeats counted: whole passes times the size, plus
    the size if the sample holds it, plus a part of the one document on which the
    budget ends. A source without words has target 0. Rows that repeat are
    separate candidates. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = text_or_empty()
    weight = quality_weight(text) if quality is None else F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    sized = docs.select(
        "doc_id", "source", count_words(text).alias("size"), (-F.log(u) / weight).alias("_key")
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    largest = sources.agg(F.max("_docs")).first()[0] or 0
    targets = source_targets(sources.drop("_docs"), weights, volume, passes).checkpoint()

    # On a logarithmic scale the keys of all weights spread alike.
    cells = max(1, -(-largest // INTERVAL_DOCS))
    keyed = sized.withColumn("_cell", F.floor(F.log("_key") * F.lit(cells)))
    cell_words = keyed.groupBy("source", "_cell").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (
        cell_words.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("_cell").alias("_of"), "_start", "source_size", "target")
    )
    inside = (
        Window.partitionBy("source", "_cell")
        .orderBy("_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = keyed.withColumn("_within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        cell_starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_of"))
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budget = F.round(F.col("target")).cast("bigint") - whole * F.col("source_size")
    part = F.least(F.col("size"), F.greatest(F.lit(0), budget - F.col("_start") - F.col("_within")))
    return placed.select(
        "doc_id", "size", "source_size", "target", (whole * F.col("size") + part).cast("bigint").alias("taken")
    )


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: left out, once or repeated, all columns untouched.

    A document of which the mix takes a part counts as whole from one half on.
    Rows that share an id are taken as often as the one taken most, those without
    an id included. Texts without words, null ones included, add nothing to the mix
    and are left out. An empty table gives an empty result.
    """
    id_name, times_name = unused_name(docs, "mix_id"), unused_name(docs, "mix_times")
    size = F.greatest("size", F.lit(1))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(id_name)
    times = mix_sources(docs, **options).groupBy(key).agg(F.max(F.floor(F.col("taken") / size + 0.5)).alias(times_name))
    drawn = docs.withColumn(id_name, key).join(times.filter(F.col(times_name) > 0), id_name)
    repeated = F.explode(F.array_repeat(F.lit(1), F.col(times_name).cast("int"))).alias(unused_name(docs, "mix_copy"))
    return drawn.select(*docs.columns, repeated).select(*docs.columns)
