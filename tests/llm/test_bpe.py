"""BPE ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import struct
import weakref

import pytest
from tokenizers import Tokenizer

from loanscope.llm.bpe import Vocabulary, encode_documents, token_digests
from loanscope.llm.text import held_in_worker

# Made-up texts with special tokens, contractions, joined characters and case oddities.
TRICKY = [
    "<|startoftext|>Hi<|endoftext|> <|x|> 's it's I'LL'VE",
    "日本語 İ̇ ﬁ 𝔘 👩‍👩‍👧 é AΣ Σ \x85  ",
    "a" * 3000,
    "unbelievable" * 40,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_text_as_the_library(spark, odd_docs, odd_texts, path):
    library = Tokenizer.from_file(path)
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + n, t) for n, t in enumerate(TRICKY)], "doc_id bigint, text string")
    )
    want = []
    for doc_id, text in [*odd_texts, *((100 + n, t) for n, t in enumerate(TRICKY))]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        said = library.decode(ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        want.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(said.encode()).hexdigest()))
    assert sorted(map(tuple, token_digests(docs, path).collect()), key=repr) == sorted(want, key=repr)


def test_decoding_packed_ids(odd_docs, path):
    with open(path, encoding="utf-8") as file:
        words = Vocabulary(file.read())
    for row in encode_documents(odd_docs, path).collect():
        assert words.decode(row.token_ids) == row.decoded


def test_empty_table(no_docs, path):
    assert token_digests(no_docs, path).count() == 0


def test_a_worker_holds_the_memory_of_one_operator():
    class Model:
        pass

    first = weakref.ref(held_in_worker("first", Model))
    assert held_in_worker("first", Model) is first()
    held_in_worker("second", Model)
    assert first() is None
