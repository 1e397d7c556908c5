"""Byte-level BPE ids and decoded bytes against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from loanscope.llm.byte_bpe import WORDS, ByteVocabulary, byte_token_digests, encode_bytes

# Made-up texts: contractions, mixed blanks, joined characters, words longer than one fold takes.
TRICKY = [
    "I'll we've 's it's  \n\n  x\t\ty \x85\xa0z",
    "日本語 İ̇ ﬁ 𝔘 👩‍👩‍👧 é AΣ Σ ½²  ",
    "a" * 5000,
    "unbelievable" * 40,
    "abcdefgh" * 8,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("made-up", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(spark, odd_docs, odd_texts, path, library):
    tricky = [(100 + n, t) for n, t in enumerate(TRICKY)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(tricky, "doc_id bigint, text string"))
    want = []
    for doc_id, text in [*odd_texts, *tricky]:
        ids = library.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        said = hashlib.sha256(library.decode_bytes(ids)).hexdigest()
        want.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), said))
    assert sorted(map(tuple, byte_token_digests(docs, path).collect()), key=repr) == sorted(want, key=repr)


def test_random_words_of_every_length(path, library):
    """Random letters of few kinds make many competing merges."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaonßé", k=rng.randint(1, 90))) for _ in range(4000)]
    with open(path, "rb") as file:
        found = ByteVocabulary(file.read()).encode(texts)
    assert [f.tolist() for f in found] == [library.encode_ordinary(t) for t in texts]


def test_decoding_gives_the_text_back(odd_docs, odd_texts, path):
    rows = encode_bytes(odd_docs, path).collect()
    want = sorted(((i, (t or "").encode()) for i, t in odd_texts), key=repr)
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in rows), key=repr) == want


def test_empty_table(no_docs, path):
    assert byte_token_digests(no_docs, path).count() == 0
