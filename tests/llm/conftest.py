"""Small made-up corpora with the odd rows that every corpus operator must take."""

from __future__ import annotations

import pytest

PROSE = "The cat of the house sat on the mat and looked at the rain that fell in the garden for a while. "

# doc_id, text, lang, source, n_chars and two extra columns whose names the operators also use.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, _text string"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, blank, copies, repeated rows, control characters, a very long one."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, PROSE * 3),
        (5, (PROSE * 3).upper()),
        (6, PROSE * 3),
        (6, PROSE * 3),
        (7, "Straße ÉTÉ été İstanbul ΣΑΣ 123 ½     x\x1cy"),
        (8, "a b c a b c a b c\nline one\nline one\n\n  \nline two\r\nline two"),
        (9, "word " * 30_000),
        (10, "#### $$$ <b> & | %% **"),
        (11, "solo"),
        (None, "no id here"),
        (None, None),
        (12, PROSE + "and then it stopped"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [
        (i, t, (None, "en", "de")[n % 3], (None, "b", "a", "b")[n % 4], None, "x", "y")
        for n, (i, t) in enumerate(odd_texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
