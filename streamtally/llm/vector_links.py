"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors of unit length are projected on random Gaussian directions and the
projections cut into cells of fixed width.  Cells of several projections make
the key of one table; close vectors share a key in at least one of many
tables.  Vectors that share a key are compared exactly, in blocks, so that no
task holds a whole large bucket.  A pair that meets in several tables counts
in the first of them only; what leaves a block are counts per vector and one
link per vector, never all pairs.  Equal vectors are compared once.

Two vectors at a cosine of 0.95 miss each other in every table with a
probability of about 0.5 percent, closer ones far more rarely.  The more
vectors there are, the more projections a key has, so that a vector meets
about as many unrelated ones in a large table as in a small one; more tables
make up for it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .texts import mixed

CELL = 2.0
BLOCK = 512
MISSED = 0.005  # the share of pairs at exactly the wanted cosine that no table brings together


@dataclass(frozen=True)
class Tables:
    """The number of tables and of projections in a key."""

    tables: int
    projections: int


def same_cell(distance: float) -> float:
    """The probability that a projection puts two vectors at this distance into one cell."""
    ratio = CELL / distance
    return math.erf(ratio / 2**0.5) - (2 / math.pi) ** 0.5 / ratio * (1 - math.exp(-(ratio**2) / 2))


def tables_for(vectors: int, cosine: float) -> Tables:
    """Keys in which a vector meets about one vector at a right angle to it, in all tables together."""
    close = same_cell(max(2 - 2 * cosine, 1e-6) ** 0.5)
    for projections in range(8, 64):
        tables = math.ceil(math.log(MISSED) / math.log(1 - close**projections))
        if vectors * tables * same_cell(2**0.5) ** projections <= 1:
            break
    return Tables(tables, projections)


@lru_cache(maxsize=4)
def _directions(dimensions: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(17)
    return rng.normal(size=(dimensions, size)), rng.uniform(0, CELL, size)


def table_keys(units: np.ndarray, shape: Tables) -> np.ndarray:
    """One key per vector and table."""
    directions, shifts = _directions(units.shape[1], shape.tables * shape.projections)
    cells = np.floor((units @ directions + shifts) / CELL).astype(np.int64).view(np.uint64).reshape(len(units), shape.tables, shape.projections)
    keys = np.broadcast_to(np.arange(shape.tables, dtype=np.uint64), cells.shape[:2])
    for p in range(shape.projections):
        keys = mixed(keys * np.uint64(31) + cells[:, :, p])
    return keys.view(np.int64)


def _prepare(shape: Tables, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's digest, unit vector and keys; nulls for vectors without a direction."""
    for batch in batches:
        digests, units, known = [], [], []
        for values in batch.column(1).to_pylist():
            x = np.array([np.nan] if not values or None in values else values, float)
            largest = np.abs(x).max()
            if not np.isfinite(largest) or largest == 0:
                digests.append(None), units.append(None)
                continue
            unit = x / largest
            unit /= np.linalg.norm(unit)
            digests.append(hashlib.md5(unit.tobytes()).digest())
            units.append(unit.tobytes())
            known.append(unit)
        found = (key for i in range(0, len(known), BLOCK) for key in table_keys(np.array(known[i : i + BLOCK]), shape).tolist())
        keys = [None if unit is None else next(found) for unit in units]
        columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "digest", "unit", "keys"])


def _smallest_linked(hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of two blocks, the smallest id reachable by the block's links."""
    while True:
        new_left = np.minimum(left, np.where(hits, right, left[:, None]).min(1))
        new_right = np.minimum(right, np.where(hits, new_left[:, None], right).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(cosine: float, shape: Tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, same, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                (ids, copies, units), (ids2, copies2, units2) = (
                    (np.array([r["node"] for r in b]), np.array([r["copies"] for r in b]), np.array([np.frombuffer(r["unit"]) for r in b]))
                    for b in (one, two)
                )
                hits = units @ units2.T >= cosine
                if same:
                    hits &= ids[:, None] != ids2
                if not hits.any():
                    continue
                low, low2 = _smallest_linked(hits, ids, ids2)
                i, j = np.nonzero(hits)
                keys, keys2 = table_keys(units, shape), table_keys(units2, shape)
                first = np.ones(len(i), bool)
                for t in range(table):
                    first &= keys[i, t] != keys2[j, t]
                i, j = i[first], j[first]
                count = np.bincount(i, copies2[j], len(ids))
                node, linked, n = ids, low, count
                if not same:
                    node, linked = np.append(ids, ids2), np.append(low, low2)
                    n = np.append(count, np.bincount(j, copies[i], len(ids2)))
                some = (n > 0) | (linked != node)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(linked[some]), pa.array(n[some].astype(np.int64))], names=["a", "b", "n"]
                )

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.95, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``n_links`` and ``component_id`` of every vector.

    Vectors link when their cosine, in double precision, is ``cosine`` or
    more.  ``n_links`` counts the other vectors linked directly, copies
    included; ``component_id`` is the smallest id reachable.  Null or zero vectors and
    vectors with null or non-finite components link with nothing.  All
    vectors must have the same number of components.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    shape = tables_for(rows.count(), cosine)
    ready = materialize(rows.mapInArrow(partial(_prepare, shape), "vec_id long, digest binary, unit binary, keys array<long>"))
    known = ready.where("digest IS NOT NULL AND vec_id IS NOT NULL")
    classes = known.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys")
    )
    classes = materialize(classes)
    keyed = classes.select("node", F.posexplode("keys").alias("t", "key"))
    # Close vectors share keys in many tables; of keys with the same members, the first table's is enough.
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    shared = shared.groupBy("size", "members").agg(F.min(F.struct("t", "key")).alias("first")).select("first.*", "size")
    members = keyed.join(shared, ["t", "key"]).join(classes.select("node", "copies", "unit"), "node")
    members = members.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("node", "key"), F.col("blocks")).cast("int"))
    grouped = members.groupBy("t", "key", "blocks", "block").agg(F.collect_list(F.struct("node", "copies", "unit")).alias("rows"))
    others = F.explode(F.sequence("block", F.col("blocks") - 1))
    left = grouped.select("t", "key", F.col("block").alias("i"), others.alias("j"), F.col("rows").alias("one"))
    right = grouped.select("t", "key", F.col("block").alias("j"), F.col("rows").alias("two"))
    tiles = left.join(right, ["t", "key", "j"]).select("t", (F.col("i") == F.col("j")).alias("same"), "one", "two")
    found = materialize(tiles.mapInArrow(_compare(cosine, shape), "a long, b long, n long"))

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    parts = connected_components(found.select("a", "b"))
    classes = classes.select("digest", "node", "copies").join(counts, "node", "left").join(parts, "node", "left")
    classes = classes.select(
        "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    out = ready.select("vec_id", "digest").join(classes, "digest", "left")
    return out.select(
        F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
