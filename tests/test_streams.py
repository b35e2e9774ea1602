"""Streaming jobs against their batch definitions."""

from collections import Counter

import pytest

from pyspark.sql import functions as F
from streamtally.operators import aggregate, decode, metrics
from streamtally.plans import audit, inputs, streams, totals

WINDOW_COLS = ["test_number", "product", "window_start", "window_end", "total_count", "total_number", "min_log_ms"]
BATCH_COLS = ["test_number", "batch_id", "key", "total_count", "total_number", "min_log_ms", "max_log_ms", "min_offset", "max_offset"]


def same_rows(a, b):
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*a.columns).collect())


def _closed_windows(spark, folder, per_run):
    purchases = inputs.purchases(spark, folder)
    wt = aggregate.window_totals(purchases)
    if per_run:
        m = purchases.groupBy("test_number").agg(F.max("log_ms").alias("m"))
        return wt.join(m, "test_number").where(F.col("window_end") <= F.col("m") - 2000).select(*WINDOW_COLS)
    m = purchases.agg(F.max("log_ms")).first()[0]
    return wt.where(F.col("window_end") <= m - 2000).select(*WINDOW_COLS)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_window_job_matches_window_totals_up_to_the_watermark(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    out = streams.window_totals_job(spark, folder)
    assert same_rows(out.select(*WINDOW_COLS), _closed_windows(spark, folder, per_run=False))
    assert out.where(F.col("end_ms") < F.col("min_ingest_ms")).count() == 0


def test_per_run_streams_use_their_own_watermark(spark, small):
    assert same_rows(streams.stream_window_totals(spark, small), _closed_windows(spark, small, per_run=True))


def test_sliding_windows_hold_the_tumbling_ones(spark, small):
    sliding = streams.sliding_window_totals(spark, small)
    assert same_rows(sliding.where("window_start % 5000 = 0"), streams.stream_window_totals(spark, small))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_batch_job_matches_batch_totals(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    out = streams.batch_totals_job(spark, folder)
    assert same_rows(out.select(*BATCH_COLS), totals.batch_totals(spark, folder))
    bad = out.where((F.col("min_ingest_ms") > F.col("max_ingest_ms")) | (F.col("max_ingest_ms") > F.col("end_ms")))
    assert bad.count() == 0


def test_batch_job_restart_writes_every_batch_once(spark, small):
    out = streams.batch_totals_restart(spark, small, stop_after=5)
    assert same_rows(out, totals.batch_totals(spark, small))


def test_stored_metrics_hold_each_run_once(spark, small):
    stored = audit.store_run_metrics(spark, small)
    runs = inputs.runs(spark, small).select("test_number", "job", "fault")
    want = metrics.label_run(audit.throughput_windows(spark, small).unionByName(audit.throughput_batches(spark, small)), runs)
    assert same_rows(stored, want.select(*stored.columns))


def test_window_audit_returns_labelled_validation(spark, small):
    got = audit.audit_window_runs(spark, small)
    runs = inputs.runs(spark, small)
    want = audit.validate_windows(spark, small).join(runs.where(F.col("job") == "structured-streaming"), "test_number")
    assert same_rows(got, want.select(*got.columns))
