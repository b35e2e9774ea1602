"""First-match crediting against a brute force on random ranges (all data made up for the test)."""

import random
from collections import Counter

from pyspark.sql import functions as F

from streamtally.operators import intervals

ORDER = ["out_ms", "lo", "hi", "test_number", "product", "tag"]
FIELDS = ["test_number", "product", "lo", "hi", "out_ms", "tag"]


def _brute(results, points):
    credit = Counter()
    uncovered = []
    for p in points:
        t, prod, x = p[0], p[3], p[4]
        matches = [r for r in results if r[0] == t and r[1] == prod and r[2] <= x < r[3]]
        if not matches:
            uncovered.append(p[:3])
            continue

        def key(r):
            return (r[4], r[2], r[3], r[0], (r[1] is not None, r[1] or ""), r[5])

        credit[min(matches, key=key)] += 1
    return credit, sorted(uncovered)


def test_first_match_is_exact_on_random_ranges(spark):
    rnd = random.Random(17)
    products = ["a", "b", None]
    results = set()
    for _ in range(120):
        lo = rnd.randint(0, 400)
        width = rnd.choice([0, 1, 3, 10, 40, 120])
        results.add((rnd.randint(1, 2), rnd.choice(products), lo, lo + width, rnd.randint(0, 5), rnd.randint(0, 1)))
    # A few ranges far wider than max_buckets buckets, which are clipped to the data first.
    results.add((1, "a", -1_000_000, 1_000_000, 9, 0))
    results.add((2, None, 50, 3_000_000, 0, 1))
    results = sorted(results, key=lambda r: tuple((x is None, x) for x in r))
    points = []
    for i in range(3000):
        points.append((rnd.randint(1, 2), rnd.randint(0, 3), i, rnd.choice(products), rnd.randint(-20, 450)))
    points += points[:50]  # archive repeats of the same records
    r_df = spark.createDataFrame(results, "test_number long, product string, lo long, hi long, out_ms long, tag long")
    p_df = spark.createDataFrame(points, "test_number long, partition int, offset long, product string, x long")
    p_df = p_df.withColumn("number", F.lit(1))
    segs = intervals.segments_for(r_df, p_df, "x", F.col("lo"), F.col("hi"), ORDER, width=16, max_buckets=64)
    credited = intervals.credit(p_df, segs, "x", 16)
    got = intervals.recount(r_df, credited, FIELDS)
    got_counts = {tuple(r[f] for f in FIELDS): r["recount"] for r in got.collect()}
    want_credit, want_uncovered = _brute(results, sorted(set(points)))
    assert len(got_counts) == len(results)
    for r in results:
        assert got_counts[r] == want_credit.get(r, 0), r
    lost = intervals.uncovered(p_df, segs, "x", 16)
    assert sorted((r["test_number"], r["partition"], r["offset"]) for r in lost.collect()) == want_uncovered
