"""Hard negatives for contrastive training, found through zone maps over ordered blocks.

The rows are laid out along a Hilbert curve, label by label, and cut into
blocks of one label, written as Parquet.  Each block's zone map holds the
smallest and largest value of every dimension.  Interval arithmetic turns a
zone map into bounds on the score that any row of the block can reach with an
anchor.  An anchor first looks for its positives, in blocks of its own label,
then for negatives whose score lies in a window below each positive's, in the
others; it reads only blocks whose bounds meet its windows.

Scores are inner products of whole numbers and exact.  Bounds only ever rule
out blocks that can't hold a result, so results don't depend on how well they
prune: they do on vectors that form clusters, and hardly on random directions
in many dimensions, where every anchor reads every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, new_work_dir

BLOCK_ROWS = 8192  # rows of a block, at most what one Arrow batch holds
ZONES_AT_ONCE = 1024  # zone maps, and anchors, that meet in one step
ANCHORS_AT_ONCE = 512
CURVE_BITS = 4  # the curve's grid has 2^4 cells along each dimension

_QUERY = "struct<ask:long,anchor:long,label:long,v:binary,low:array<double>,high:array<double>>"
_FOUND = "ask long, anchor long, window int, score long, vec_id long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (whole numbers below ``2 ** bits``).

    A key is a row of bytes; keys in byte order follow the curve.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            # In the upper half the first axis is mirrored, in the lower one both axes change places.
            upper = (axis >> np.uint32(level) & 1).astype(bool)
            change = np.where(upper, 0, (x[0] ^ axis) & below).astype(np.uint32)
            x[0] ^= np.where(upper, below, change)
            axis ^= change
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flips = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> np.uint32(level) & 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flips
    planes = [x >> np.uint32(level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


@dataclass(frozen=True)
class Grid:
    """Number of dimensions and range of the whole-number components of all vectors."""

    dimensions: int
    least: float
    largest: float

    @property
    def stored(self) -> str:
        """The type that holds any component: small whole numbers, or doubles."""
        return "<i2" if -32768 <= self.least and self.largest < 32768 else "<f8"

    @property
    def exact(self) -> type:
        """The fastest type in which scores are sums without rounding."""
        most = max(abs(self.least), abs(self.largest))
        return np.float32 if self.dimensions * most * most < 1 << 24 else np.float64

    def read(self, column: pa.Array | list) -> np.ndarray:
        joined = b"".join(column.to_pylist() if isinstance(column, pa.Array) else column)
        return np.frombuffer(joined, self.stored).reshape(-1, self.dimensions).astype(self.exact)


def _encode(grid: Grid, scale: float):
    """Scale and round the vectors, pad them to equal length and add their place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = (grid.largest - grid.least) / (1 << CURVE_BITS) or 1.0
        for batch in batches:
            vectors = batch.column(2)
            sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
            x = np.zeros((len(sizes), grid.dimensions))
            x[np.arange(grid.dimensions) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
            keys = hilbert_keys(((x - grid.least) / cell).clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            columns = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(grid.stored), keys)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["vec_id", "label", "v", "place"])

    return run


def _cut(grid: Grid, block_rows: int):
    """Cut rows in order into blocks of one label; of equal rows in a row one stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = batch.column(2).to_pylist()
            new = np.array([row != last for row, last in zip(zip(ids, labels, rows), [before, *zip(ids, labels, rows)])], bool)
            before = (ids[-1], labels[-1], rows[-1]) if len(ids) else before
            kept = np.flatnonzero(new)
            border = np.flatnonzero(np.diff(labels[kept])) + 1
            out = []
            for part in np.split(kept, border):
                for at in range(0, len(part), block_rows):
                    some = part[at : at + block_rows]
                    joined = b"".join(rows[i] for i in some)
                    x = np.frombuffer(joined, grid.stored).reshape(-1, grid.dimensions)
                    out.append((int(labels[some[0]]), len(some), x.min(0).tobytes(), x.max(0).tobytes(), ids[some].tobytes(), joined))
            names = ["label", "size", "least", "largest", "ids", "rows"]
            types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)

    return run


def _windows(queries: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' bounds, one row per query; missing windows are empty."""
    low, high = (queries.field(name).to_pylist() for name in ("low", "high"))
    most = max((len(x) for x in low), default=0)
    out = np.full((2, len(low), most), [[[np.inf]], [[-np.inf]]])
    for i, (a, b) in enumerate(zip(low, high)):
        out[0, i, : len(a)], out[1, i, : len(b)] = a, b
    return out[0], out[1]


def needed_blocks(
    v: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, largest: np.ndarray, size: np.ndarray, fits: np.ndarray, k: int
) -> np.ndarray:
    """Which blocks each query must read for the ``k`` best rows of each of its windows.

    A row's score lies between the sums of the smaller and of the larger
    products per dimension.  A block that lies in a window with more than
    ``k`` rows makes blocks that can't reach its lower bound superfluous.
    """
    up, down = np.maximum(v, 0).astype(float), np.minimum(v, 0).astype(float)
    top = up @ largest.T + down @ least.T
    bottom = up @ least.T + down @ largest.T
    out = np.zeros(fits.shape, bool)
    for w in range(low.shape[1]):
        floor, ceiling = low[:, w, None], high[:, w, None]
        sure = fits & (bottom >= floor) & (top <= ceiling) & (size > k)
        reached = np.where(sure, bottom, -np.inf).max(1, initial=-np.inf)[:, None]
        out |= fits & (floor <= ceiling) & (top >= np.maximum(floor, reached)) & (bottom <= ceiling)
    return out


def _choose(grid: Grid, own: bool, k: int):
    """For each group of queries and of zone maps, the queries that must read each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, zones = batch.column(0)[i].values, batch.column(1)[i].values
                label, zone = queries.field("label").to_numpy(), zones.field("label").to_numpy()
                fits = (label[:, None] == zone) == own
                bounds = grid.read(zones.field("least")), grid.read(zones.field("largest")), zones.field("size").to_numpy()
                need = needed_blocks(grid.read(queries.field("v")), *_windows(queries), *bounds, fits, k)
                asked = np.flatnonzero(need.any(0))
                taken = [queries.take(pa.array(np.flatnonzero(need[:, b]))) for b in asked]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, taken)]).astype(np.int32), pa.concat_arrays([queries[:0], *taken]))
                yield pa.RecordBatch.from_arrays([zones.field("block").take(pa.array(asked)), lists], names=["block", "queries"])

    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    some = np.arange(len(scores))
    if len(scores) > k:
        some = np.flatnonzero(scores >= -np.partition(-scores, k - 1)[k - 1])
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def _score(grid: Grid, k: int):
    """The best ``k`` rows of a block for each window of the queries that read it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries = batch.column(0)[i].values
                ids = np.frombuffer(batch.column(1)[i].as_py(), np.int64)
                rows = grid.read([batch.column(2)[i].as_py()])
                ask, anchor, v = queries.field("ask").to_numpy(), queries.field("anchor").to_numpy(), grid.read(queries.field("v"))
                low, high = _windows(queries)
                found = []
                for q in range(len(ask)):
                    if q % 64 == 0:
                        scores = v[q : q + 64] @ rows.T
                    mine = scores[q % 64]
                    for w in range(low.shape[1]):
                        inside = np.flatnonzero((mine >= low[q, w]) & (mine <= high[q, w]) & (ids != anchor[q]))
                        best = inside[_best(mine[inside], ids[inside], k)]
                        found.append((np.full(len(best), q), np.full(len(best), w), mine[best], ids[best]))
                q, w, score, vec_id = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((4, 0), np.int32)
                columns = [ask[q], anchor[q], w.astype(np.int32), score.astype(np.int64), vec_id.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["ask", "anchor", "window", "score", "vec_id"])

    return run


def _search(queries: DataFrame, blocks: DataFrame, grid: Grid, own: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each window of each query, numbered by ``rank`` from 1."""
    zones = blocks.select("block", "label", "size", "least", "largest")
    packs = max(1, -(-zones.count() // ZONES_AT_ONCE))
    groups = max(1, -(-queries.count() // ANCHORS_AT_ONCE))
    zones = zones.groupBy(F.pmod(F.xxhash64("block"), F.lit(packs)).alias("pack")).agg(F.collect_list(F.struct(*zones.columns)).alias("zones"))
    row = F.struct("ask", "anchor", "label", "v", "low", "high")
    grouped = queries.groupBy(F.pmod(F.xxhash64("ask"), F.lit(groups)).alias("group")).agg(F.collect_list(row).alias("queries"))
    grouped = grouped.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))).withColumn("pack", F.col("pack").cast("long"))
    meetings = grouped.join(zones, "pack").select("queries", "zones")
    asked = meetings.mapInArrow(_choose(grid, own, k), f"block long, queries array<{_QUERY}>")
    read = asked.join(blocks.select("block", "ids", "rows"), "block").select("queries", "ids", "rows")
    found = read.mapInArrow(_score(grid, k), _FOUND)
    order = Window.partitionBy("ask", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    label: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels that score clearly less.

    Components are scaled by ``scale`` and rounded down; a row's score is its
    inner product with the anchor.  Ties go to the smaller id.  An anchor's
    positives are the ``positives`` best other rows of its label; a positive's
    negatives are the ``negatives`` best rows of other labels whose score lies
    between the two percentages ``window`` of the positive's score.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part.  A shorter vector counts as filled up with zeros;
    equal rows count once, and rows that share the anchor's id are neither its
    positives nor its negatives.  A positive with a negative score has no
    negatives.  Scores beyond 2^53 are rounded.  The blocks are written under
    the session's shared folder.
    """
    numbers = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), numbers.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    size, least, largest = known.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    grid = Grid(size or 1, math.floor((least or 0) * scale), math.floor((largest or 0) * scale))
    encode = _encode(grid, scale), "vec_id long, label long, v binary, place binary"

    order = ["label", "place", "vec_id"]
    ordered = known.mapInArrow(*encode).repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "v")
    cut = ordered.mapInArrow(_cut(grid, block_rows), "label long, size long, least binary, largest binary, ids binary, rows binary")
    folder = new_work_dir(vectors.sparkSession, "blocks")
    cut.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)

    anchors = known.where(is_anchor).mapInArrow(*encode).select(F.xxhash64("vec_id", "label", "v").alias("ask"), F.col("vec_id").alias("anchor"), "label", "v")
    anchors = materialize(anchors.dropDuplicates(["ask"]))
    everything = [F.array(F.lit(x)).alias(name) for name, x in (("low", -math.inf), ("high", math.inf))]
    best = materialize(_search(anchors.select("*", *everything), blocks, grid, True, positives))

    in_order = F.array_sort(F.collect_list(F.struct("rank", "score")))
    wanted = best.where("score >= 0").groupBy("ask").agg(in_order.alias("found"))
    low = F.transform("found", lambda x: F.ceil(x["score"] * window[0] / 100).cast("double"))
    high = F.transform("found", lambda x: F.floor(x["score"] * window[1] / 100).cast("double"))
    asked = anchors.join(wanted.select("ask", low.alias("low"), high.alias("high")), "ask")
    hard = _search(asked, blocks, grid, False, negatives)

    chosen = best.select("ask", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["ask", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
