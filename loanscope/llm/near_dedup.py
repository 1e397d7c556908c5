"""Near-duplicate documents by MinHash bands, odd sketches and a full comparison.

A document is the set of its word shingles. Documents are linked when the shared
part of two sets reaches ``SIMILAR_PERCENT`` of their union, and a component is
what links connect.

1. Each document gets MinHash samples. Groups of samples form bands; similar sets
   agree on some band. Many more samples, the least hash of each of ``BINS`` ranges,
   are folded into an odd sketch, a bitmap in which each sample flips one bit. The
   population count of two sketches' XOR estimates high similarities precisely.
2. Equal sets are one node from then on, however many copies there are.
3. In every band, each node is paired with the band's most central node, the one
   that meets the most others over all its bands: as many pairs as nodes, not all
   pairs. Edited copies of one text resemble that text more than each other, so few
   are left over. Pairs whose sketches are far apart are dropped, the others are
   compared on their full sets, and links form components.
4. Where a band still holds several components, its nodes are joined on their
   rarest shingles. Two sets as similar as asked for always share one of the
   rarest fifth, in whatever order rarity is measured, so this finds every link
   left; texts that merely share a common passage don't meet. The join itself
   leaves out pairs within one component, pairs whose sketches are far apart, and
   pairs that can't share enough after the shingle they meet on. The rest is
   compared in full.

Full comparisons are dealt out in blocks, each with the pairs between two shares of the
documents. A document's text reaches a block once, however many pairs it has there.

Nothing is collected: links and components stay in tables, and rows of frequent
keys stay where they are (``skew.join_results``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.skew import join_results
from loanscope.llm.text import held_in_worker, text_slices
from loanscope.session import checkpoint_root

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
# At 80 % similarity a pair shares no band with probability (1 - 0.8**4)**24, about 3 in a million.
BANDS, ROWS = 24, 4
# Samples and bits of an odd sketch.
BINS = 8192
SKETCH_LONGS = 32
# Text that one side of a block of comparisons holds, and the fewest sides to deal texts into.
BLOCK_BYTES = 8 << 20
BLOCK_SIDES = 6

RARITY_SLOTS = 1 << 18
REMEMBERED_WORDS = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_BAND_FACTORS = _rng.integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z.

    With fewer than ``words`` words the whole sequence is the only shingle, and a
    text without words has none.
    """
    said = text.lower().split()
    if not said:
        return np.empty(0, np.uint64)
    hashes = held_in_worker(_Hashes, _Hashes)
    hashed = np.fromiter(map(hashes.__getitem__, said), np.uint64, len(said))
    size = min(words, len(hashed))
    rows = len(hashed) - size + 1
    value = np.full(rows, size, np.uint64)
    for k in range(size):
        value = _scramble(value + hashed[k : k + rows])
    return np.unique(value)


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and the odd sketch of a non-empty set, as 64-bit integers."""
    low = found.astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start : start + 2048] * _FACTORS).min(axis=1), out=least)
    samples = least.astype(np.uint64)
    keys = _scramble((samples.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
    # The set is sorted, so the least hash of each range comes first in it.
    ranges = found // np.uint64((1 << 64) // BINS)
    leasts = found[np.append(True, ranges[1:] != ranges[:-1])]
    flips = np.bincount((_scramble(leasts) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return keys.view(np.int64), np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def far_limit(total, m=F):
    """Largest XOR count of the sketches of two sets that are as similar as asked for.

    ``total`` is the sum of their sizes, a column, or an array with ``m`` = numpy. The
    limit lies five standard deviations above the mean count at that similarity.
    """
    alike, bits = SIMILAR_PERCENT / 100, 64 * SKETCH_LONGS
    union = total / (1 + alike)
    samples = BINS * (1 - m.exp(-union / BINS))
    lonely = m.exp(-total / (2 * BINS))  # the other set has nothing in the range
    differ = samples * (1 - alike) * (2 - lonely)
    spread = 4 * samples * alike * (1 - alike) * (1 - samples / union) + differ * lonely * (1 - lonely)
    fade = m.exp(-2 * differ / bits)  # differences that meet on one bit cancel out
    noise = bits / 4 * (1 - fade * fade) - differ * fade * fade
    return bits / 2 * (1 - fade) + 5 * m.sqrt(fade * fade * spread + noise) + 2


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        sizes, keys, bands, sketches = [], [], [], []
        for text in texts:
            found = shingles(text, words)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            band, sketch = signature(found) if len(found) else (None, None)
            bands.append(band)
            sketches.append(sketch)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs), pa.array(sketches, longs)],
            ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
        )


def _confirm(pairs: pa.Table, texts: pa.Table, words: int) -> pa.Table:
    """The pairs ``a, b`` of one block whose full sets are similar."""
    sets: dict[int, list[np.ndarray]] = {}
    for node, text in zip(texts.column("node").to_pylist(), texts.column("text").cast(pa.binary()), strict=True):
        sets.setdefault(node, []).append(shingles(text.as_py(), words))
    pairs = pairs.select(["a", "b"])
    keep = [
        any(similar(x, y) for x in sets[a] for y in sets[b])
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist(), strict=True)
    ]
    return pairs.filter(pa.array(keep, pa.bool_()))


def _count_slots(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each slot of a table of fixed size."""
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for _, texts in text_slices(batches):
        for text in texts:
            counts += np.bincount((shingles(text, words) % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rarest_shingles(texts: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``node, n, rare``: the shingles of each text that any similar text shares one of at least.

    ``texts`` has ``node`` and ``text``. Of n shingles these are the
    n - ceil(0.8 n) + 1 rarest, by how full their slot is, rarest first. Ties go by
    hash, so all texts order their shingles alike.
    """
    slots = texts.select("text").mapInArrow(partial(_count_slots, words=words), "slot bigint, n bigint")
    table = np.zeros(RARITY_SLOTS, np.int64)
    for slot, n in slots.groupBy("slot").agg(F.sum("n")).toPandas().itertuples(index=False):  # RARITY_SLOTS rows at most
        table[slot] = n
    shipped = texts.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = shipped.value
        for batch, said in text_slices(batches):
            sizes, rare = [], []
            for found in (shingles(text, words) for text in said):
                order = np.lexsort((found, full[(found % np.uint64(RARITY_SLOTS)).astype(np.int64)]))
                most = len(found) - -(-SIMILAR_PERCENT * len(found) // 100) + 1
                sizes.append(len(found))
                rare.append(found[order[:most]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["node", "n", "rare"]
            )

    return texts.select("node", "text").mapInArrow(choose, "node bigint, n bigint, rare array<bigint>")


def _far_apart(a: str, b: str, total: Column) -> Column:
    counts = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_LONGS)]
    return reduce(lambda x, y: x + y, counts) > far_limit(total)


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``.

    Each turn points the neighbours of every node at the smallest one near it,
    first the larger neighbours, then the smaller ones, until nothing moves. The
    links never outnumber those given, and a chain shortens exponentially.
    """

    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        # ``b`` is a neighbour of ``a``; every edge is seen from one or from both ends.
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = ends.filter(F.col("b") > F.col("a")) if larger else ends
        new = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            new = new.unionByName(least.select("a", F.col("least").alias("b")))
        return new.filter(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.filter(F.col("a") != F.col("b")).distinct().checkpoint()
    before = state(edges)
    while True:
        edges = rewired(rewired(edges, True), False).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def find_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Texts are compared on their shingles of ``words`` words.
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included, and that document is kept. Texts without words (null, empty or
    blank) are linked with nothing. Documents without an id join no component but
    that of their exact copies. Rows that repeat an id are one document. An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>"
    marked = docs.select("doc_id", "text").mapInArrow(partial(_sketch, words=words), schema).checkpoint()
    sets = (
        marked.filter(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("bands").alias("bands"),
            F.any_value("sketch").alias("sketch"),
            F.any_value("n_shingles").alias("n"),
        )
        .checkpoint()
    )
    nodes = sets.filter(F.col("node").isNotNull())

    # The nodes of every band that has more than one, with the band's most central node.
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1).checkpoint()
    met_by = (
        join_results(banded, shared, "band", "size")
        .groupBy("node")
        .agg(F.sum("size").alias("meets"), F.collect_list("band").alias("bands"))
        .select("node", "meets", F.explode("bands").alias("band"))
        .checkpoint()
    )
    central = F.max_by("node", F.struct("meets", "node")).alias("lead")
    leads = met_by.groupBy("band").agg(central, F.count(F.lit(1)).alias("size")).checkpoint()
    members = join_results(met_by.drop("meets"), leads, "band", "size").checkpoint()
    sketches = nodes.select("node", "sketch", "n")

    def with_sketch(pairs: DataFrame, end: str) -> DataFrame:
        return pairs.join(sketches.select(*[F.col(c).alias(n) for c, n in (("node", end), ("sketch", f"sketch_{end}"), ("n", f"n_{end}"))]), end)

    pairs = members.filter(F.col("node") != F.col("lead")).select(
        F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b")
    )
    near = with_sketch(with_sketch(pairs.distinct(), "b"), "a").filter(
        ~_far_apart("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"))
    )

    touched = members.select("node").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(touched, "node", "left_semi").checkpoint()

    held = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    sides = max(BLOCK_SIDES, -(-held // BLOCK_BYTES))
    side = lambda node: F.pmod(F.xxhash64(node), F.lit(sides))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("block", side("a") * sides + side("b")).checkpoint()
        ends = pairs.select(F.col("block").alias("place"), F.col("a").alias("node")).union(pairs.select("block", "b")).distinct()
        return (
            pairs.groupBy("block")
            .cogroup(ends.join(texts, "node").groupBy("place"))
            .applyInArrow(lambda some, said: _confirm(some, said, words), "a bigint, b bigint")
        )

    links = confirmed(near.select("a", "b")).checkpoint()
    found = connected(links).checkpoint()

    # Bands with several components: their nodes meet again on rare shingles.
    placed = members.filter(F.col("size") > 2).join(found, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.filter(F.col("low") != F.col("high")).select("band")
    open_ = placed.join(mixed, "band", "left_semi").select("node", "component").distinct().checkpoint()
    # ``left`` counts a set's shingles from this one on: the most that it can share with a
    # set whose first common shingle this is.
    rare = rarest_shingles(texts.join(open_, "node", "left_semi"), words)
    rare = rare.select("node", "n", F.col("rare").alias("all"), F.posexplode("rare").alias("at", "rare"))
    before = [F.get("all", F.col("at") - k).alias(f"before{k}") for k in (1, 2)]
    rare = rare.select("node", "n", "rare", (F.col("n") - F.col("at")).alias("left"), *before)
    keyed = rare.distinct().join(open_, "node").checkpoint()

    # For each shingle, what is outside its largest component meets all the others.
    parts = keyed.groupBy("rare", "component").agg(F.count(F.lit(1)).alias("part"))
    most = parts.groupBy("rare").agg(
        F.max_by("component", F.struct("part", "component")).alias("main"), F.count(F.lit(1)).alias("parts")
    )
    several = (
        keyed.join(most.filter(F.col("parts") > 1), "rare")
        .join(sketches.drop("n"), "node")
        .select("rare", "node", "n", "left", "before1", "before2", "component", "main", "sketch")
        .checkpoint()
    )
    strays = several.filter(F.col("component") != F.col("main")).drop("main").alias("x")
    # Two strays meet once, not once from either side. A pair that shares one of the shingles
    # just before this one has met there already, where it could share more.
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    steps = (("before1", "before1"), ("before1", "before2"), ("before2", "before1"), ("before2", "before2"))
    met_before = reduce(lambda p, q: p | q, [F.col(f"x.{i}").eqNullSafe(F.col(f"y.{j}")) & F.col(f"x.{i}").isNotNull() for i, j in steps])
    enough = (100 + SIMILAR_PERCENT) * F.least("x.left", "y.left") >= SIMILAR_PERCENT * (F.col("x.n") + F.col("y.n"))
    may_link = (F.col("x.component") != F.col("y.component")) & once & enough & ~met_before & ~_far_apart("x.sketch", "y.sketch", F.col("x.n") + F.col("y.n"))
    met = strays.join(several.alias("y"), (F.col("x.rare") == F.col("y.rare")) & may_link)
    more = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    late = confirmed(more).checkpoint()
    if not late.isEmpty():
        found = connected(links.unionByName(late)).checkpoint()

    classes = (
        nodes.select("set_key", "node", "copies").join(found, "node", "left")
        .select("set_key", "copies", F.coalesce("component", "node").alias("component_id"))
        .unionByName(sets.filter(F.col("node").isNull()).select("set_key", "copies", F.col("node").alias("component_id")))
        .checkpoint()
    )
    slim = marked.select("doc_id", "n_shingles", "set_key")
    alone = slim.filter(F.col("set_key").isNull()).withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    grouped = join_results(slim.filter(F.col("set_key").isNotNull()), classes, "set_key", "copies")
    return (
        grouped.select(*columns)
        .unionByName(alone.select(*columns))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each component, all columns untouched.

    Texts without words (null, empty or blank) and documents without an id all stay.
    Rows that repeat an id stay or go together. An empty table gives an empty result.
    """
    dropped = find_near_duplicates(docs, words).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
