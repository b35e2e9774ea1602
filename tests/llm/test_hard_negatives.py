"""Hard negatives against a brute-force search, the curve's order, and pruning by zone maps."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def searched(rows):
    """The same search row by row, for unique rows."""
    known = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, y in known:
        if a % 50:
            continue
        scores = sorted((-sum(p * q for p, q in zip(v, w)), i, z) for i, w, z in known if i != a)
        for s, p, _ in [x for x in scores if x[2] == y][:5]:
            fit = [(n, i) for n, i, z in scores if z != y and -50 * s <= -100 * n <= -95 * s][:3]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit, 1)}
    return out


def clusters(seed, n, dims=6):
    """Made-up vectors around a few centres, some equal, with labels that cut across the centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dims))
    vectors = centres[rng.integers(8, size=n)] + rng.normal(size=(n, dims)) * 0.05
    vectors[:40] = vectors[0]
    return [(i, list(map(float, v)), int(rng.integers(3)), "mine") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_equals_brute_force(spark, block_rows):
    odd = [(5000, None, 1, ""), (5050, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1, ""), (5100, [math.nan] * 6, 1, ""), (5150, [0.5] * 6, None, ""), (None, [0.5] * 6, 1, "")]
    more = [(5200, [0.0] * 6, 0, ""), (5250, [], 0, ""), (5300, [-9.0] * 6, 7, ""), (5301, [1.5], 2, "")]
    rows = clusters(1, 400) + odd + more
    vectors = spark.createDataFrame(rows + rows[50:60], SCHEMA).repartition(3)
    found = mining.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, block_rows=block_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == searched(rows) and len(got) > 50


def test_large_components_and_empty_table(spark):
    rows = [(i, [1e4 * (i % 7 + 1), -3e3], i % 2, "") for i in range(60)]
    found = mining.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == searched(rows)
    assert mining.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = mining.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(cells)), key=lambda i: keys[i].tobytes())]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_spare_most_blocks_of_clustered_vectors():
    vectors = np.array([v for _, v, _, _ in clusters(2, 4000)])
    keys = mining.hilbert_keys(((vectors + 6) / 12 * 16).astype(int).clip(0, 15), 4)
    blocks = np.array_split(vectors[sorted(range(4000), key=lambda i: keys[i].tobytes())], 80)
    least, largest, size = np.array([b.min(0) for b in blocks]), np.array([b.max(0) for b in blocks]), np.array([len(b) for b in blocks])
    v, one = vectors[::50], np.ones((80, 1))
    need = mining.needed_blocks(v, one * -np.inf, one * np.inf, least, largest, size, np.ones((80, 80), bool), 5)
    assert need.mean() < 0.5
    for query, needed in zip(v, need):
        best = sorted(((b @ query).max(), i) for i, b in enumerate(blocks))[-1]
        assert needed[best[1]]
