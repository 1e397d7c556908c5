"""Text rules shared by the corpus operators, as Spark expressions and for Arrow batches.

A word is a run of characters other than the space and the five ASCII control
blanks; only the letters A-Z are lower-cased. ``bytes.split()`` and
``bytes.lower()`` follow exactly these rules, so code that runs in Python
workers takes texts as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Texts are handed to Python code in slices of about this many bytes.
SLICE_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus under ``data_dir``, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched."""
    return F.translate(text, UPPER, LOWER)


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``buckets``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(-1))


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes; null is empty.

    A slice ends once it holds ``SLICE_BYTES``, so memory stays bounded by that
    or by one text, whichever is larger.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        start, held = 0, []
        size = 0
        for i in range(batch.num_rows):
            value = column[i].as_py() or b""
            held.append(value)
            size += len(value)
            if size >= SLICE_BYTES:
                yield batch.slice(start, len(held)), held
                start, held, size = i + 1, [], 0
        if held:
            yield batch.slice(start, len(held)), held


_held: dict[Hashable, Any] = {}


def held_in_worker(name: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` builds under ``name``, kept until this process asks for another name.

    Workers outlive a query's stages. So the models and word memories of an earlier
    stage make room before the next stage builds its own.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def without(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    """``batch`` less ``column``."""
    return batch.select([c for c in batch.schema.names if c != column])
