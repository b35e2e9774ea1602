"""Near-duplicate texts: a Jaccard join on word shingles.

A text is the set of its five-word shingles.  Texts with equal sets form one
class and one member stands for all.  Representatives meet in tiles: the
smallest values of several hash functions over a text's shingles make keys,
and texts are compared only where they share a key.  With 40 keys of four
values each, two texts at the threshold of 0.8 miss each other with a
probability below 1e-9.

A text carries a hashed bitmap sized for its band of set sizes.  The bits
that only one of two texts has bound their overlap from above, which settles
most pairs; the rest are decided by intersecting the sorted shingle arrays.

Large groups of near copies don't make pairs of all members.  In a first
round every text is compared with the smallest one of its tiles only.  Texts
joined that way need no further comparison with each other, so the second
round compares only members of different components, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .components import connected_components
from .texts import mixed, slices, with_results, words

SHINGLE = 5
KEYS, VALUES = 40, 4
BLOCK = 512
BROADCAST_IDS = 1_000_000  # 8 MB; with more ids the texts are shuffled to them
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, KEYS * VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, sorted within each text, and the offsets that part them."""
    found, at = words(column, lower=True)
    count = np.diff(at)
    size = np.minimum(count, SHINGLE)
    per_text = np.where(count > 0, count - size + 1, 0)
    text = np.repeat(np.arange(len(count)), per_text)
    first = at[:-1][text] + np.arange(len(text)) - (np.cumsum(per_text) - per_text)[text]
    shingle = size[text].astype(np.uint64)
    for i in range(SHINGLE):
        value = found[np.minimum(first + i, len(found) - 1)] if len(found) else found
        shingle = np.where(i < size[text], mixed(shingle * np.uint64(0x9E3779B97F4A7C15) + value), shingle)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _bitmap(shingles: np.ndarray) -> bytes:
    """Four to eight bits per shingle; the number of bits is a power of two."""
    size = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _features(column: pa.Array) -> list:
    sets, at = shingle_sets(column)
    count = np.diff(at)
    some = np.flatnonzero(count)
    keys = np.zeros((len(count), KEYS), np.uint64)
    for k in range(KEYS if len(some) else 0):
        for v in range(VALUES):
            hashed = sets * _FACTORS[k * VALUES + v]
            least = np.minimum.reduceat(hashed ^ (hashed >> np.uint64(29)), at[some])
            keys[some, k] = mixed(keys[some, k] * np.uint64(31) + least + np.uint64(k))
    spans = [sets[a:b] for a, b in zip(at, at[1:])]
    sums = np.zeros((len(count), 2), np.uint64)
    if len(some):
        sums[some, 0], sums[some, 1] = np.add.reduceat(mixed(sets), at[some]), np.add.reduceat(mixed(~sets), at[some])
    return [
        pa.array(count.astype(np.int64)),
        pa.array([x.tobytes() for x in sums], pa.binary()),
        pa.array([_bitmap(x) if len(x) else b"" for x in spans], pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * KEYS, pa.int32()), pa.array(keys.view(np.int64).ravel())),
    ]


def _folded(bitmap: np.ndarray, size: int) -> np.ndarray:
    while len(bitmap) > size:
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def _may_link(a: np.ndarray, n_a: int, others: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Whether the overlap can reach ``percent`` of the union, by set sizes and bitmaps of equal length."""
    only_a = np.bitwise_count(a & ~others).sum(1, dtype=np.int64)
    only_other = np.bitwise_count(~a & others).sum(1, dtype=np.int64)
    overlap = np.minimum(n_a - only_a, n - only_other)
    return 100 * overlap >= percent * (n_a + n - overlap)


def _bitmap_filter(percent: int):
    """Keep the pairs whose bitmaps allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            keep = []
            for x, y, i, j in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), n_a, n_b):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                size = min(len(x), len(y))
                keep.append(bool(_may_link(_folded(x, size), i, _folded(y, size)[None], np.array([j]), percent)[0]))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare_blocks(percent: int):
    """Pairs from two blocks of one tile that are in different components and may link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, left, right in zip(*(c.to_pylist() for c in batch.columns)):
                pairs: list[tuple[int, int]] = []
                groups: dict[int, list] = {}
                for row in right:
                    groups.setdefault(len(row["bits"]), []).append(row)
                for size, rows in groups.items():
                    nodes, parts, counts = (np.array([r[k] for r in rows]) for k in ("node", "component", "n"))
                    bits = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), size)
                    for row in left:
                        near = (parts != row["component"]) & (100 * np.minimum(counts, row["n"]) >= percent * np.maximum(counts, row["n"]))
                        if same:
                            near &= nodes > row["node"]
                        near = np.flatnonzero(near)
                        if not len(near):
                            continue
                        own = np.frombuffer(row["bits"], np.uint8)
                        small = min(size, len(own))
                        others = bits[near]
                        while others.shape[1] > small:
                            half = others.shape[1] // 2
                            others = others[:, :half] | others[:, half:]
                        hit = near[_may_link(_folded(own, small), row["n"], others, counts[near], percent)]
                        pairs += [(row["node"], int(x)) for x in nodes[hit]]
                a, b = zip(*pairs) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _exact_filter(percent: int):
    """Keep the pairs whose texts link, by intersecting their shingle sets."""

    def sets(column: pa.Array) -> list[np.ndarray]:
        # A text that occurs in several pairs is cut into shingles once.
        texts = column.dictionary_encode()
        found, at = shingle_sets(texts.dictionary)
        return [found[at[i] : at[i + 1]] for i in texts.indices.to_numpy()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (x for some in slices(batch, 2) for x in slices(some, 3)):
                keep = []
                for x, y in zip(sets(part.column(2)), sets(part.column(3))):
                    overlap = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def link_texts(docs: DataFrame, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every text.

    Two texts link when their shingle sets' overlap is at least ``percent``
    (80 or more) of their union; letters A-Z count as a-z.  A text of one to
    four words is one shingle.  ``component_id`` is the smallest id reachable by
    links, the text's own included.  Null texts and texts without words have
    no shingles and link with nothing; rows without an id keep a null
    component; repeated rows are returned each.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    fields = [("n", T.LongType()), ("digest", T.BinaryType()), ("bits", T.BinaryType()), ("keys", T.ArrayType(T.LongType()))]
    features = materialize(with_results(docs, "text", fields, _features, keep=["doc_id"]))
    sets = features.where("n > 0 AND doc_id IS NOT NULL")
    classes = materialize(sets.groupBy("digest", "n").agg(F.min("doc_id").alias("node")))
    nodes = sets.join(classes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id"])
    nodes = nodes.select(F.col("doc_id").alias("node"), "n", "bits", "keys")

    # Keys that several representatives share, with the smallest of them.
    keyed = nodes.select("node", F.posexplode("keys").alias("k", "key")).drop("k")
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    tiles = materialize(keyed.join(shared.select("key", "first"), "key"))

    looks = nodes.select("node", "n", "bits")
    stars = tiles.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = materialize(_verified(docs, _bounded(stars, looks, percent), percent))
    parts = connected_components(links)

    members = tiles.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_tiles = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    members = members.select("key", "node", "component").join(mixed_tiles.where("x != y").select("key", "size"), "key").join(looks, "node")
    pairs = _pairs_between(members, percent)
    more = _verified(docs, pairs.distinct(), percent)
    parts = connected_components(links.unionByName(more))

    classes = classes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = features.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(classes, "digest", "left")
    return out.select(F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _bounded(pairs: DataFrame, looks: DataFrame, percent: int) -> DataFrame:
    left, right = (looks.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return both.mapInArrow(_bitmap_filter(percent), "a long, b long")


def _pairs_between(members: DataFrame, percent: int) -> DataFrame:
    """Compare the members of each tile in blocks, so that no task holds a whole large tile."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node", "key"), F.col("blocks")).cast("int"))
    row = F.struct("node", "component", "n", "bits")
    grouped = members.groupBy("key", "blocks", "block").agg(F.collect_list(row).alias("rows"))
    left = grouped.select("key", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), F.col("rows").alias("left"))
    right = grouped.select("key", F.col("block").alias("j"), F.col("rows").alias("right"))
    both = left.join(right, ["key", "j"]).select((F.col("i") == F.col("j")).alias("same"), "left", "right")
    return both.mapInArrow(_compare_blocks(percent), "a long, b long")


def _verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that truly link; only their texts are read and cut into shingles again.

    The texts are joined first, so that one Python function does it all: a task
    with two of them would need two Python workers, which stay and hold memory.
    """
    pairs = materialize(pairs)
    needed = materialize(pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct())
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_exact_filter(percent), "a long, b long")
