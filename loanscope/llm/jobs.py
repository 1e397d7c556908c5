"""The corpus operators applied to whole tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the corpus
tables as ``<table>.parquet``, and returns the operator's full result. Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanscope.llm.bpe import token_digests
from loanscope.llm.byte_bpe import byte_token_digests
from loanscope.llm.exact_dedup import mark_exact_duplicates
from loanscope.llm.language import held_out_languages
from loanscope.llm.language_model import held_out_scores
from loanscope.llm.mixing import mix_sources
from loanscope.llm.near_dedup import find_near_duplicates
from loanscope.llm.quality_model import held_out_quality
from loanscope.llm.quality_rules import judge_quality
from loanscope.llm.repeated_spans import remove_repeated_spans
from loanscope.llm.source_divergence import audit_sources
from loanscope.llm.text import read_corpus_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each distinct text stays, for every document."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the languages' usual make-up and the verdict, for every document."""
    return judge_quality(read_corpus_table(spark, data_dir, "documents"))


def bpe_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return held_out_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a third of them."""
    return held_out_languages(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which near-duplicate component every document belongs to by its word pairs, and which one stays."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"), words=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in the corpus, and the digest of the rest."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir, "documents")).drop("kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by models that never saw a seventh of them."""
    return held_out_scores(read_corpus_table(spark, data_dir, "documents"))


def byte_bpe_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_token_digests(read_corpus_table(spark, data_dir, "documents"), ranks)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms each of them overuses."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))
