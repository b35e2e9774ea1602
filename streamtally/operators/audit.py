"""The audit of one mode's runs, as DataFrames.

Given the input log, one mode's output log and the run list, the audit
rejects output records of the wrong shape, mode or run, collapses exact
copies, recounts every result from the input log and derives the three
metric tables, each labelled with job, fault and test number.  Runs are
independent: every join and group carries the run's number, so auditing
runs together or one by one gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BATCH_MODE, WINDOW_MODE
from ..session import materialize
from . import aggregate, decode, metrics, quality, reconcile

VALIDATION_COLUMNS = ["job", "fault", "test_number", "timestamp", "output_number", "purchases_number"]
THROUGHPUT_COLUMNS = ["timestamp", "throughput", "job", "fault", "test_number"]
LATENCY_COLUMNS = ["end_to_end_latency", "processing_latency", "output_timestamp", "job", "fault", "test_number"]


def audit_run(
    purchase_log: DataFrame,
    output_log: DataFrame,
    runs: DataFrame,
    mode: str,
    purchases: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Validation, throughput, latency and rejected records of every run of ``mode`` in ``runs``.

    ``purchases`` may pass the audited runs' input already decoded (archive
    repeats allowed).  Returns a dict with ``spark_validate``,
    ``spark_throughput``, ``spark_latency`` (the metric tables),
    ``rejected_records``, and the intermediate ``purchases`` and ``results``
    for further reports.  The output log is decoded once: its distinct results
    are written to the shared folder and read from there.
    """
    if mode not in (WINDOW_MODE, BATCH_MODE):
        raise ValueError(f"unknown mode {mode!r}")
    mode_runs = runs.where(F.col("job") == mode).select("test_number", "job", "fault")
    ids = mode_runs.select("test_number")
    # Only the audited runs' input is decoded: the filter precedes the parse.
    if purchases is None:
        purchases = decode.decode_purchases(purchase_log.join(ids, "test_number", "left_semi"), distinct=False)
    if mode == WINDOW_MODE:
        results = decode.decode_window_results(output_log, distinct=False).join(ids, "test_number", "left_semi")
        distinct = materialize(aggregate.distinct_window_results(results))
        validation = reconcile.validate_windows(reconcile.recount_by_time(purchases, distinct))
        rated = metrics.with_rate_floor(distinct)
        source = "window_output_log"
    else:
        results = decode.decode_batch_results(output_log, distinct=False).join(ids, "test_number", "left_semi")
        distinct = materialize(aggregate.distinct_batch_results(results))
        validation = reconcile.validate_batches(reconcile.recount_by_offset(purchases, distinct))
        rated = metrics.with_rate_rounded(distinct)
        source = "batch_output_log"
    return {
        "spark_validate": metrics.label_run(validation, mode_runs).select(*VALIDATION_COLUMNS),
        "spark_throughput": metrics.label_run(metrics.throughput(rated), mode_runs).select(*THROUGHPUT_COLUMNS),
        "spark_latency": metrics.label_run(metrics.latency(distinct, []), mode_runs).select(*LATENCY_COLUMNS),
        "rejected_records": quality.check_output_log(output_log, runs, mode, source),
        "purchases": purchases,
        "results": distinct,
    }
