"""Byte-level BPE: ranked merges folded over the distinct words of each batch, and decoding.

A text is cut into words by the vocabulary's split pattern. The distinct words of a
batch become rows of byte arrays, and one fold merges all of them together: each
step joins, in every word that still has a mergeable pair, its pair of lowest rank
(the leftmost of equals). A pair's rank is that of the bytes it makes. Words longer
than ``FOLD_BYTES`` take their merges from a heap instead, so that a text without
any blank costs no more than its length asks for. Ids of the words are then laid out
in text order. Decoding looks up each id's bytes and concatenates them.

The vocabulary is a rank file: one line per token, its bytes in base64 and its rank.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import text_slices

# The split pattern that byte-level vocabularies of this kind were trained with.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer words are merged one by one.
FOLD_BYTES = 64
TOKENS = "doc_id bigint, token_ids binary, decoded binary"
_NO_MERGE = np.iinfo(np.int64).max


class ByteVocabulary:
    """Token ranks: encodes words to ids and ids to bytes."""

    def __init__(self, definition: bytes):
        self._rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
        size = max(self._rank.values()) + 1
        tokens = [b""] * size
        for token, rank in self._rank.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte = np.array([self._rank[bytes([b])] for b in range(256)], np.int64)
        # Every pair of tokens that together make a token, as one number, in order.
        self._base = size
        pairs = {
            self._rank[token[:cut]] * size + self._rank[token[cut:]]: rank
            for token, rank in self._rank.items()
            for cut in range(1, len(token))
            if token[:cut] in self._rank and token[cut:] in self._rank
        }
        self._made = pairs
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_rank = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of what the pairs make; ``_NO_MERGE`` where that is no token or ``right`` is none."""
        pair = np.where(right < 0, -1, left * self._base + right)
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._pair_rank[at], _NO_MERGE)

    def _fold(self, words: np.ndarray) -> np.ndarray:
        """Merged ids of words given as rows of byte ids padded with -1; merged-away places become -1.

        Each row is a linked list of tokens: a token sits where its first byte was.
        """
        rows, width = words.shape
        ids = np.concatenate([words, np.full((rows, 1), -1)], axis=1)
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        after[:, width] = width
        ranks = np.full((rows, width), _NO_MERGE)
        ranks[:, : width - 1] = self._ranks(words[:, :-1], words[:, 1:])
        open_rows = np.arange(rows)
        while len(open_rows):
            place = ranks[open_rows].argmin(axis=1)
            low = ranks[open_rows, place]
            going = low < _NO_MERGE
            open_rows, place, low = open_rows[going], place[going], low[going]
            gone = after[open_rows, place]
            follower = after[open_rows, gone]
            ids[open_rows, place], ids[open_rows, gone] = low, -1
            after[open_rows, place] = follower
            inside = follower < width
            before[open_rows[inside], follower[inside]] = place[inside]
            ranks[open_rows, gone] = _NO_MERGE
            ranks[open_rows, place] = self._ranks(low, ids[open_rows, follower])
            ahead = before[open_rows, place]
            has = ahead >= 0
            ranks[open_rows[has], ahead[has]] = self._ranks(ids[open_rows[has], ahead[has]], low[has])
        return ids[:, :width]

    def _merge_long(self, word: bytes) -> list[int]:
        """Ids of one word, its merges taken from a heap."""
        ids = self._byte[np.frombuffer(word, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        made, base = self._made.get, self._base
        heap = [(rank, i) for i in range(size - 1) if (rank := made(ids[i] * base + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or made(ids[i] * base + ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := made(ids[i] * base + ids[k])) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := made(ids[h] * base + ids[i])) is not None:
                heapq.heappush(heap, (rank, h))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` one after another, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # Words of like length share a matrix, so padding stays below half of it.
        width = 1
        while width <= FOLD_BYTES:
            chosen = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            if len(chosen):
                padded = b"".join(words[i].ljust(width, b"\0") for i in chosen.tolist())
                raw = self._byte[np.frombuffer(padded, np.uint8)].reshape(-1, width)
                ids = self._fold(np.where(np.arange(width) < lengths[chosen, None], raw, -1))
                real = ids >= 0
                found.append((chosen, real.sum(axis=1), ids[real]))
            width *= 2
        for i in np.flatnonzero(lengths > FOLD_BYTES).tolist():
            ids = np.array(self._merge_long(words[i]), np.int64)
            found.append((np.array([i]), np.array([len(ids)]), ids))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.concatenate([f[0] for f in found])
        held = np.concatenate([f[1] for f in found])
        flat = np.concatenate([f[2] for f in found])
        counts = np.zeros(len(words), np.int64)
        counts[order] = held
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(held) - held
        return flat[_ranges(starts, counts)], counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        pieces = [_splitter().findall(text) for text in texts]
        words = pa.array([p for found in pieces for p in found], pa.string()).dictionary_encode()
        ids, counts = self.encode_words(words.dictionary.cast(pa.binary()).to_pylist())
        use = words.indices.to_numpy()
        placed = ids[_ranges((np.cumsum(counts) - counts)[use], counts[use])].astype("<u4")
        ends = np.concatenate([[0], np.cumsum(counts[use])])[np.cumsum([len(p) for p in pieces])]
        return np.split(placed, ends[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        found = self._tokens.take(pa.array(ids))
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int64)[found.offset : found.offset + len(found) + 1]
        return data.to_pybytes()[ends[0] : ends[-1]] if len(found) else b""


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``, then on from ``starts[1]``, with ``counts`` numbers each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(WORDS)


@lru_cache(maxsize=2)
def _vocabulary(definition: bytes) -> ByteVocabulary:
    """The vocabulary, built once in each worker."""
    return ByteVocabulary(definition)


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """Every document's ``token_ids`` (little-endian 32-bit) and the bytes ``decoded`` from them.

    ``ranks`` is the path of the rank file on the machine that starts the job. Texts
    are encoded whole, without special tokens; a null text is empty and has no
    tokens. Repeated rows stay, columns other than ``doc_id`` and ``text`` are
    ignored, and an empty table gives an empty result.
    """
    with open(ranks, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(definition.value)
        for batch, texts in text_slices(batches):
            ids = words.encode([t.decode() for t in texts])
            columns = [
                batch.column("doc_id"),
                pa.array([i.tobytes() for i in ids], pa.binary()),
                pa.array([words.decode(i) for i in ids], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, TOKENS)


def byte_token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, as encoded above."""
    return encode_bytes(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
