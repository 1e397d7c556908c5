"""A corpus prepared for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, or
at the end their tokens; its result is written as Parquet and read again as the
next stage's input. The tokenizer file is looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanscope.llm.bpe import encode_documents
from loanscope.llm.exact_dedup import drop_exact_duplicates
from loanscope.llm.language import keep_identified, learn_languages
from loanscope.llm.mixing import draw_mix
from loanscope.llm.near_dedup import drop_near_duplicates
from loanscope.llm.text import read_corpus_table
from loanscope.session import work_dir


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return keep_identified(docs, learn_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return draw_mix(docs)


def bpe_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language id", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("bpe tokens", bpe_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
