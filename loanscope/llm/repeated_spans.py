"""Removing passages that repeat anywhere in the corpus, by suffix sorting.

A byte is removed if it lies in a string of ``SPAN`` bytes that also starts
somewhere else. Strings that repeat are found without comparing documents:

1. Each string of ``SPAN`` bytes is keyed by the ``ANCHOR`` bytes in it whose hash
   is least. The key depends on the string alone, so equal strings share it, and
   neighbouring strings mostly do too: they form one segment of text. Where text
   repeats itself, as a run of blanks does, neighbours share a key at several places;
   they form two segments or more, so that such a key never counts as single.
2. Segments whose key occurs once can't repeat and are dropped. Equal segments
   are merged and counted.
3. Different segments with one key are suffix-sorted together, in two stages:
   only suffixes smaller than their successors are sorted directly, and one scan
   over the buckets induces the order of the rest. Then neighbours in that order
   whose common prefix reaches ``SPAN`` bytes repeat.
4. A key with much text is dealt out over several tasks. What is single in its
   part is then matched across the parts by digest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.skew import join_results
from loanscope.llm.text import text_slices
from loanscope.session import work_dir

SPAN = 400
ANCHOR = 100
# Strings keyed at once, and bytes that one suffix sort takes.
CHUNK = 1 << 18
SORTED_BYTES = 1 << 20
# Most strings in a segment of text that repeats itself.
JOINED_STARTS = 1000
# Bytes that suffixes are first sorted by; only equal ones are compared further.
SHORT = 16

_FACTOR = 0x9E3779B97F4A7C15
_inverse = pow(_FACTOR, -1, 1 << 64)
_size = CHUNK + SPAN + 1
_POWERS = np.cumprod(np.full(_size, _FACTOR, np.uint64))
_INVERSES = np.cumprod(np.full(_size, _inverse, np.uint64))


def _anchors(data: np.ndarray, span: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``span`` bytes: where its least anchor starts, and all anchor hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)])])
    hashes = (sums[anchor:] - sums[:-anchor]) * _INVERSES[: len(data) - anchor + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # The place breaks ties, so the first of equal anchors counts.
    ranked = (hashes & ~np.uint64((1 << 20) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    width = span - anchor + 1
    padded = np.full(-(-len(ranked) // width) * width, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - span + 1
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    return (least & np.uint64((1 << 20) - 1)).astype(np.int64), hashes


def segments(text: bytes, span: int = SPAN, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first start and number of starts of each segment: a run of strings with one key."""
    keys, firsts, counts = [], [], []
    for begin in range(0, len(text) - span + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(len(text) - begin, CHUNK + span - 1), begin).astype(np.uint64)
        at, hashes = _anchors(data, span, anchor)
        key = hashes[at]
        run = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(run, append=len(at))
        many = at[run] != at[run + length - 1]
        size = np.where(many, np.minimum(JOINED_STARTS, -(-length // 2)), length)
        cuts = -(-length // size)
        first = np.repeat(run, cuts) + np.repeat(size, cuts) * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        keys.append(key[first].view(np.int64))
        firsts.append(first + begin)
        counts.append(np.diff(first, append=len(at)))
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _sort_directly(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` of suffixes ordered by their first ``depth`` bytes, without a long key for each."""
    places = sorted(starts.tolist(), key=lambda i: text[i : i + SHORT])
    at = 0
    while at < len(places):
        end, head = at + 1, text[places[at] : places[at] + SHORT]
        while end < len(places) and text.startswith(head, places[end]) and len(head) == SHORT:
            end += 1
        if end - at > 1:
            places[at:end] = sorted(places[at:end], key=lambda i: text[i + SHORT : i + depth])
        at = end
    return np.array(places, np.int64)


def suffix_order(text: bytes, depth: int = SPAN) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by their first ``depth`` bytes at least.

    Suffixes smaller than their successor are sorted directly. Every other one
    follows from the order of its successor, in one scan over the buckets of
    first bytes.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    step = np.append(np.sign(np.diff(data.astype(np.int16))), -1)  # the end is smaller than any byte
    after = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rising = step[after] > 0
    direct = _sort_directly(text, np.flatnonzero(rising), depth)
    direct_first = data[direct]

    induced: dict[int, list[np.ndarray]] = {int(data[-1]): [np.array([n - 1])]}
    order = []
    for byte in np.unique(data).tolist():
        bucket = induced.pop(byte, [])
        new = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        while len(new):  # runs of one byte induce within their own bucket
            new = new[new > 0] - 1
            new = new[data[new] == byte]
            bucket.append(new)
        low, high = np.searchsorted(direct_first, [byte, byte + 1])
        whole = np.concatenate([*bucket, direct[low:high]])
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        for larger in np.unique(first).tolist():
            induced.setdefault(larger, []).append(before[first == larger])
    return np.concatenate(order)


def repeated_starts(texts: list[bytes], counts: list[int], span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Which strings repeat among segments with ``counts`` starts each, and which are the first of their kind."""
    joined = b"".join(texts)
    lengths = np.array([len(t) for t in texts])
    base = np.cumsum(lengths) - lengths
    valid = np.zeros(len(joined), bool)
    for at, count in zip(base.tolist(), counts, strict=True):
        valid[at : at + count] = True
    order = suffix_order(joined, span)
    order = order[valid[order]]
    places = order.tolist()
    same = np.array([joined[a : a + span] == joined[b : b + span] for a, b in zip(places, places[1:], strict=False)], bool)
    repeated, first = np.zeros(len(joined), bool), np.zeros(len(joined), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    first[order[np.append(True, ~same)[: len(order)]]] = True
    return repeated[valid], first[valid]


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        found = [segments(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        columns = [np.concatenate([f[k] for f in found]) for k in range(3)]
        ids = [batch.column(c).take(pa.array(owner)) for c in ("id", "row")]
        yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["id", "row", "key", "start", "starts"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "row", "start", "key", "starts", "segment", "digest"]
    for batch, texts in text_slices(batches):
        rows = []
        found = zip(batch.column("id").to_pylist(), batch.column("row").to_pylist(), batch.column("found").to_pylist(), texts, strict=True)
        for doc, row, places, text in found:
            for p in places:
                segment = text[p["start"] : p["start"] + p["starts"] + SPAN - 1]
                rows.append((doc, row, p["start"], p["key"], p["starts"], segment, xxhash.xxh3_128_digest(segment)))
        types = [pa.int64()] * 5 + [pa.binary()] * 2
        columns = list(zip(*rows, strict=True)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of segments that arrive in order of key and part.

    Keys are gathered until they hold ``SORTED_BYTES``. For keys in several parts,
    strings that still may repeat elsewhere are returned with their digest.
    """

    def settle(rows: list[dict]) -> pa.RecordBatch:
        repeated, first = repeated_starts([r["segment"] for r in rows], [r["starts"] for r in rows])
        out, at = [], 0
        for r in rows:
            here, kind = repeated[at : at + r["starts"]], first[at : at + r["starts"]]
            at += r["starts"]
            if r["copies"] == 1:
                out += [(r["digest"], int(s), int(n), None) for s, n in zip(*_runs(here), strict=True)]
            if r["parts"] > 1:
                for s in np.flatnonzero(kind).tolist():
                    out.append((r["digest"], s, 1, xxhash.xxh3_128_digest(r["segment"][s : s + SPAN])))
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = (pa.binary(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["digest", "at", "length", "string"]
        )

    held, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            group = row["key"], row["part"]
            if size >= SORTED_BYTES and group != last:
                yield settle(held)
                held, size = [], 0
            held.append(row)
            size += len(row["segment"])
            last = group
    if held:
        yield settle(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        rows = []
        for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
            edge = np.zeros(len(text) + 1, np.int32)
            for s in spans or ():
                edge[s["from"]] += 1
                edge[s["to"]] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text``.

    Texts are UTF-8 bytes; null is empty. Matches lie within documents, never
    across two. ``n_spans`` counts the maximal removed runs, and ``kept_text``
    (binary, as a cut may split a character) is what remains. Rows that repeat
    are copies of each other like any. An empty table gives an empty result.
    """
    folder = work_dir(docs.sparkSession, "repeated-spans")
    read = docs.sparkSession.read

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return read.schema(table.schema).parquet(os.path.join(folder, name))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(text).alias("row"), text.alias("text"))
    strings = stored(
        "strings",
        rows.filter(F.octet_length("text") >= SPAN).mapInArrow(
            _find_segments, "id bigint, row bigint, key bigint, start bigint, starts bigint"
        ),
    )
    keys = stored("keys", strings.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).filter(F.col("uses") > 1))
    found = (
        join_results(strings, keys, "key", "uses")
        .groupBy("id", "row")
        .agg(F.collect_set(F.struct("start", "starts", "key")).alias("found"))
    )
    # Documents without such a key are done; the texts of the others are kept at hand.
    open_ = F.col("found").isNotNull()
    texts = stored(
        "texts",
        rows.join(found, ["id", "row"], "left").select(
            "doc_id", "id", "row", "found",
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            F.when(~open_, F.sha2("text", 256)).alias("kept_sha256"),
            F.when(open_, F.col("text")).alias("text"),
        ),
    )
    cut = texts.filter(open_).select("id", "row", "found", "text").mapInArrow(
        _cut_segments,
        "id bigint, row bigint, start bigint, key bigint, starts bigint, segment binary, digest binary",
    )
    distinct = stored("segments", cut.groupBy("key", "segment", "digest", "starts").agg(F.count(F.lit(1)).alias("copies")))
    rivals = stored(
        "rivals",
        distinct.groupBy("key")
        .agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.length("segment")).alias("_bytes"))
        .filter(F.col("kinds") > 1)
        .select("key", "kinds", F.ceil(F.col("_bytes") / SORTED_BYTES).alias("parts")),
    )
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).alias("part")
    sorted_ = stored(
        "sorted",
        join_results(distinct, rivals, "key", "kinds")
        .select("key", part, "parts", "segment", "digest", "starts", "copies")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(_sort_segments, "digest binary, at bigint, length bigint, string binary"),
    )
    across = (
        sorted_.filter(F.col("string").isNotNull())
        .groupBy("string")
        .agg(F.collect_list(F.struct("digest", "at", "length")).alias("same"))  # at most one from each part
        .filter(F.size("same") > 1)
        .select(F.inline("same"))
    )
    whole = distinct.filter(F.col("copies") > 1).select("digest", F.lit(0).cast("bigint").alias("at"), F.col("starts").alias("length"))
    repeats = sorted_.filter(F.col("string").isNull()).drop("string").unionByName(across).unionByName(whole)
    flags = stored(
        "flags",
        repeats.groupBy("digest")
        .agg(F.collect_set(F.struct("at", "length")).alias("repeats"))
        .join(distinct.select("digest", "copies"), "digest"),
    )
    begin = F.col("start") + F.col("r.at")
    spans = (
        join_results(cut.select("id", "row", "start", "digest"), flags, "digest", "copies")
        .select("id", "row", "start", F.explode("repeats").alias("r"))
        .select("id", "row", F.struct(begin.alias("from"), (begin + F.col("r.length") + (SPAN - 1)).alias("to")).alias("span"))
        .groupBy("id", "row")
        .agg(F.collect_set("span").alias("spans"))
    )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary"
    removed = texts.filter(open_).join(spans, ["id", "row"], "left").select("doc_id", "text", "spans").mapInArrow(_remove, schema)
    none = F.lit(0).cast("bigint")
    # One row per key, so Spark leaves this join out when ``kept_text`` is not asked for.
    full = rows.groupBy("id", "row").agg(F.any_value("text").cast("binary").alias("kept_text"))
    untouched = texts.filter(~open_).drop("text").join(full, ["id", "row"], "left").select(
        "doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256", "kept_text"
    )
    return removed.unionByName(untouched)
