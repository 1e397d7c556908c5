"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one last token in its BPE encoding. It is found from
shorter prefixes: a token that ends at the prefix is the last one exactly when it
is compatible with the last token before it, meaning that BPE leaves that pair
apart. So one scan over the word, with all vocabulary entries ending at each
character from an Aho-Corasick automaton (the suffix matches), stores the last
token of each prefix, and back-pointers give the word's ids. No merge queue is
needed, and the cost grows with the word's length.

The vocabulary is a ``tokenizers`` file whose words end with a marked symbol. Its
text rules are followed: NFC, lower case, the split pattern, bytes as symbols,
and special tokens found in the text as written.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanscope.llm.text import held_in_worker, text_slices

# Words whose encoding a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 100_000
# The last symbol of a word is shifted by this much, so it differs from the same symbol inside.
_LAST = 0x1000


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Vocabulary:
    """A BPE vocabulary with word ends: encodes texts to ids and decodes ids to text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self._specials)) + ")")
        (split,) = (p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self._symbols = _byte_symbols()

        # Tokens are known by their place in the order of merges; single symbols come first.
        ids = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = {a + b for a, b in merges}
        ranked = [t for t in ids if t not in made] + [a + b for a, b in merges]
        place = {t: n for n, t in enumerate(ranked)}
        self._id = [ids[t] for t in ranked]
        self._length = [len(self._inner(t)) for t in ranked]
        self._halves = [(n, n) for n in range(len(ranked))]
        self._merged = {}
        for a, b in merges:
            self._halves[place[a + b]] = (place[a], place[b])
            self._merged[place[a], place[b]] = place[a + b]
        self._ending = ahocorasick.Automaton()
        for n, token in enumerate(ranked):
            self._ending.add_word(self._inner(token), n)
        self._ending.make_automaton()
        self._apart: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def _inner(self, token: str) -> str:
        """A token as symbols, the word end folded into the last one."""
        if not token.endswith(self._end) or token == self._end:
            return token
        body = token[: -len(self._end)]
        return body[:-1] + chr(ord(body[-1]) + _LAST)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when one follows the other.

        Merges are undone from the latest on; at each step the two tokens that
        touch must not have been merged before the one just undone was made.
        """
        pair = left * len(self._id) + right
        known = self._apart.get(pair)
        if known is not None:
            return known
        a, b, before, apart = left, right, len(self._id), True
        while True:
            merged = self._merged.get((a, b))
            if merged is not None and merged < before:
                apart = False
                break
            whole_a, whole_b = self._halves[a][0] == a, self._halves[b][0] == b
            if whole_a and whole_b:
                break
            if not whole_a and (whole_b or a > b):
                before, a = a, self._halves[a][1]
            else:
                before, b = b + 1, self._halves[b][0]  # of equal merges, the left one comes first
        if len(self._apart) >= 4 * REMEMBERED_WORDS:
            self._apart.clear()
        self._apart[pair] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece of text between splits."""
        symbols = "".join(map(self._symbols.__getitem__, word.encode()))
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + _LAST)
        last = [-1] * (len(symbols) + 1)
        for stop, token in self._ending.iter(symbols):
            if last[stop + 1] >= 0:
                continue
            start = stop + 1 - self._length[token]
            if start == 0 or last[start] >= 0 and self._compatible(last[start], token):
                last[stop + 1] = token
        ids, at = [], len(symbols)
        while at:
            ids.append(self._id[last[at]])
            at -= self._length[last[at]]
        return ids[::-1]

    def _remember(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(self._words) >= REMEMBERED_WORDS:
            self._words.clear()
        found = self._words[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the decoded text."""
        ids = []
        for n, part in enumerate(self._special.split(text) if "<|" in text else (text,)):
            if n % 2:
                ids.append(struct.pack("<I", self._specials[part]))
                continue
            if not part.isascii():
                # Characters are lower-cased one by one, so a final sigma is like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in self._pieces.findall(part.lower()):
                ids.append(self._words.get(word) or self._remember(word))
        packed = b"".join(ids)
        return packed, self.decode(packed)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids: their tokens, special ones too, with spaces between."""
        return " ".join(map(self.tokens.__getitem__, map(itemgetter(0), struct.iter_unpack("<I", ids))))


TOKENS = "doc_id bigint, token_ids binary, decoded string"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def _run(docs: DataFrame, vocabulary: str, rows: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    definition, name = docs.sparkSession.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held_in_worker(name, lambda: Vocabulary(definition.value))
        for batch, texts in text_slices(batches):
            yield rows(batch.column("doc_id"), [words.encode(t.decode()) for t in texts])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every document's ``token_ids`` (little-endian 32-bit) and the text ``decoded`` from them.

    ``vocabulary`` is the path of the tokenizer file on the machine that starts
    the job. Texts are encoded whole; a null text is empty and has no tokens.
    Repeated rows stay; an empty table gives an empty result.
    """

    def rows(ids, found):
        columns = [ids, pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    return _run(docs, vocabulary, rows, TOKENS)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, as encoded above."""

    def rows(ids, found):
        digest = lambda value: hashlib.sha256(value).hexdigest()
        columns = [
            ids,
            pa.array([len(f[0]) // 4 for f in found], pa.int64()),
            pa.array([digest(f[0]) for f in found]),
            pa.array([digest(f[1].encode()) for f in found]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _run(docs, vocabulary, rows, DIGESTS)
