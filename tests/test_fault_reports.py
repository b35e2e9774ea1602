"""Fault reports against brute force, and draws against their weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from streamtally.operators import metrics
from streamtally.plans import audit


def test_throughput_stretches_expand_to_its_seconds(spark, odd):
    seconds = F.explode(F.sequence("from_second", F.col("to_second") - 1)).alias("second")
    expanded = audit.throughput_stretches(spark, odd).select("test_number", seconds, "throughput")
    want = audit.throughput_windows(spark, odd).unionByName(audit.throughput_batches(spark, odd))
    assert same_rows(expanded, want.groupBy("test_number", F.unix_seconds("timestamp").alias("second")).agg(F.sum("throughput").alias("throughput")))


def test_a_wrong_clock_costs_two_rows(spark):
    fifty_years = 50 * 365 * 86_400_000
    rows = [(1, 7, 0, fifty_years), (1, 5, 2000, 4000), (1, 0, 4000, 5000), (2, 3, 1000, 1999)]
    rated = spark.createDataFrame(rows, "test_number long, rate long, min_ingest_ms long, end_ms long")
    got = sorted(tuple(r) for r in metrics.throughput_stretches(rated).collect())
    assert got == [(1, 0, 2, 7), (1, 2, 4, 12), (1, 4, fifty_years // 1000, 7)]


def slowest(intake):
    median = lambda xs: sorted(xs)[(len(xs) - 1) // 2]
    off = lambda xs: sum(abs(x - median(xs)) for x in xs)
    found = []
    for first in range(1, len(intake) - 1):
        for end in range(first + 1, len(intake)):
            inner, outer = intake[first:end], intake[:first] + intake[end:]
            if median(inner) < median(outer):
                found.append((off(inner) + off(outer), first, end - first, median(inner), median(outer)))
    return min(found)[1:] if found else None


def test_merged_latencies_stay_within_the_rank_error(spark):
    rng = np.random.default_rng(4)
    rows = [(run, int(x)) for run in range(6) for x in rng.lognormal(8 + run % 2, 1, 5000)] + [(0, None)]
    runs = spark.createDataFrame([(i, "streaming", "ab"[i % 2]) for i in range(7)], "test_number long, job string, fault string")
    summaries = metrics.summarise_latencies(spark.createDataFrame(rows, "test_number long, end_to_end_latency long"))
    for r in metrics.latency_by_fault(summaries, runs).collect():
        mine = np.sort([x for run, x in rows if x is not None and "ab"[run % 2] == r["fault"]])
        assert (r["n_runs"], r["n"]) == (3, len(mine))
        for q in (0.5, 0.95, 0.99):
            value, rank = r[f"p{round(100 * q)}"], np.ceil(q * len(mine))
            assert value in mine
            assert np.searchsorted(mine, value) - 0.01 * len(mine) <= rank <= np.searchsorted(mine, value, "right") + 0.01 * len(mine)


def test_storing_latencies_again_replaces_a_run(spark, small, tmp_path):
    first = audit.latency_by_fault(spark, small, str(tmp_path)).collect()
    audit.latency_by_fault(spark, small, str(tmp_path))
    assert sorted(audit.stored_latency_by_fault(spark, small, str(tmp_path)).collect()) == sorted(first)


def chi_square(seen, weights):
    want = np.array(weights) / sum(weights) * sum(seen)
    return ((np.array(seen) - want) ** 2 / want).sum(), len(want) - 1
