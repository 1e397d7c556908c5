"""Exact duplicates among documents, safe for groups that hold much of the corpus.

Copies are combined in three stages, each comparing whole contents (the text is
a grouping key beside its digest):

1. every input task combines its own copies before anything is shuffled;
2. the survivors meet by digest, text and a salt taken from the id, so even a
   group with a third of all rows is spread over ``salts`` tasks;
3. the winners of the salts, at most ``salts`` per text, are combined by digest.

Each document then learns its group's winner through the digest. Two different
texts with one digest would stop the job rather than be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.skew import join_results
from loanscope.llm.text import ascii_lower, text_or_empty, unused_name
from loanscope.session import checkpoint_root

SALTS = 32


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (largest id) and ``group_size``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    """
    text = ascii_lower(text_or_empty())
    rows = docs.select("doc_id", text.alias("_text"), F.sha2(text, 256).alias("text_sha256"))
    salted = rows.groupBy(
        "text_sha256", "_text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt")
    ).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    whole = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "_text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    one_text = F.assert_true(F.count(F.lit(1)) == 1, F.lit("two different texts share a digest"))
    return (
        whole.groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), one_text.alias("_one"))
        .filter(F.col("_one").isNull())
        .drop("_one")
    )


def mark_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The largest ``doc_id`` of a group is kept. Documents without an id are kept
    only if no copy has one (``keep_id`` is then null). Rows that repeat both id
    and text are one document and share their verdict. Other columns are
    ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    groups = duplicate_groups(docs, salts).checkpoint()
    digests = docs.select("doc_id", F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256"))
    return join_results(digests, groups, "text_sha256", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row per distinct text, all columns untouched.

    The winners' texts are compared by digest with the documents' own, and rows
    that repeat an id and a text are reduced to one. Null and empty texts are one
    text, of which one document stays. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    groups = duplicate_groups(docs, salts).checkpoint()
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    names = [unused_name(docs, "dedup_sha"), unused_name(docs, "dedup_id")]
    keyed = docs.withColumns(dict(zip(names, (F.sha2(ascii_lower(text_or_empty()), 256), key), strict=True)))
    winners = groups.select(
        F.col("text_sha256").alias(names[0]), F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias(names[1])
    )
    # Both steps need the same placement of rows, so the texts are shuffled once.
    kept = keyed.join(winners, names, "left_semi").dropDuplicates(names)
    return kept.select(*docs.columns)
