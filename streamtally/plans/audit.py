"""The audit: recount results from the input log, validate, and derive metrics."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clocks import epoch_ms, now_ms
from ..functions.codecs import batch_result_json, window_result_json
from ..operators import aggregate, decode, metrics, onset, reconcile, reports
from ..operators import audit as audit_ops
from ..schemas import BATCH_MODE, BATCH_RESULT_FIELDS, PURCHASE_COLUMNS, RECORD_ID, WINDOW_MODE, WINDOW_RESULT_FIELDS
from ..session import materialize, new_work_dir
from ..sources.run_tables import read_runs, write_runs
from ..sources.tables import read_log
from . import inputs

log = logging.getLogger(__name__)


# ---- recounts -------------------------------------------------------------


def recount_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct window result with the purchases credited to it."""
    rc = reconcile.recount_by_time(inputs.purchases(spark, folder, distinct=False), inputs.window_distinct(spark, folder))
    return rc.select(*WINDOW_RESULT_FIELDS, "recount")


def recount_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct batch result with the purchases credited to it by offset range."""
    rc = reconcile.recount_by_offset(inputs.purchases(spark, folder, distinct=False), inputs.batch_distinct(spark, folder))
    return rc.select(*BATCH_RESULT_FIELDS, "recount")


def uncovered_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Input purchases that no window result covers."""
    return reconcile.uncovered_by_time(inputs.purchases(spark, folder, distinct=False), inputs.window_results(spark, folder))


def uncovered_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Input purchases that no batch result covers."""
    return reconcile.uncovered_by_offset(
        inputs.purchases(spark, folder, distinct=False), inputs.batch_results(spark, folder)
    )


def validate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and window start: reported count against recount, all products summed."""
    return reconcile.validate_windows(
        reconcile.recount_by_time(inputs.purchases(spark, folder, distinct=False), inputs.window_distinct(spark, folder))
    )


def validate_units_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and window start: reported units against credited units."""
    return reconcile.validate_units_windows(
        reconcile.recount_by_time(inputs.purchases(spark, folder, distinct=False), inputs.window_distinct(spark, folder))
    )


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct batch result: reported count against recount."""
    return reconcile.validate_batches(
        reconcile.recount_by_offset(inputs.purchases(spark, folder, distinct=False), inputs.batch_distinct(spark, folder))
    )


# ---- rates, throughput, latency --------------------------------------------


def rate_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Window mode's per-result rate."""
    return metrics.with_rate_floor(inputs.window_distinct(spark, folder)).select(
        "test_number", "product", "window_start", "min_ingest_ms", "end_ms", "out_ms", "total_count", "dur", "rate"
    )


def rate_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Batch mode's per-result rate, rounding up after 650 ms."""
    return metrics.with_rate_rounded(inputs.batch_distinct(spark, folder)).select(
        "test_number", "product", "min_offset", "min_ingest_ms", "end_ms", "out_ms", "total_count", "dur", "rate"
    )


def throughput_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and second, summed rates of active window results."""
    return metrics.throughput(metrics.with_rate_floor(inputs.window_distinct(spark, folder)))


def throughput_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and second, summed rates of active batch results."""
    return metrics.throughput(metrics.with_rate_rounded(inputs.batch_distinct(spark, folder)))


def latency_windows(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end and processing latency per distinct window result."""
    return metrics.latency(inputs.window_distinct(spark, folder), ["product", "window_start", "out_ms"])


def latency_batches(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end and processing latency per distinct batch result."""
    return metrics.latency(inputs.batch_distinct(spark, folder), ["product", "min_offset", "out_ms"])


def _all_latencies(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["test_number", "end_to_end_latency", "processing_latency", "output_timestamp"]
    return latency_windows(spark, folder).select(*cols).unionByName(latency_batches(spark, folder).select(*cols))


def label_run(spark: SparkSession, folder: str) -> DataFrame:
    """Latency rows of every run labelled with job, fault and test number."""
    labelled = metrics.label_run(_all_latencies(spark, folder), inputs.runs(spark, folder))
    return labelled.select("end_to_end_latency", "processing_latency", "output_timestamp", "job", "fault", "test_number")


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 of end-to-end latency per run."""
    return metrics.latency_quantiles(_all_latencies(spark, folder))


def latency_by_fault(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typical and high latencies under each fault, merged from one stored summary per run."""
    out = out or new_work_dir(spark, "latency-summaries")
    latencies = []
    for mode, found in ((WINDOW_MODE, latency_windows(spark, folder)), (BATCH_MODE, latency_batches(spark, folder))):
        latencies.append(_runs_of(spark, folder, mode, found).select("test_number", "end_to_end_latency"))
    summaries = materialize(metrics.summarise_latencies(latencies[0].unionByName(latencies[1])))
    write_runs({"latency_summaries": summaries}, summaries, out, ["test_number"])
    return stored_latency_by_fault(spark, folder, out)


def stored_latency_by_fault(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The same from summaries stored before, without reading any log."""
    summaries = read_runs(spark, out, "latency_summaries", "test_number bigint, n bigint, sketch binary")
    return metrics.latency_by_fault(summaries, inputs.runs(spark, folder))


def throughput_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's throughput as stretches of seconds in which it doesn't change."""
    window = metrics.with_rate_floor(inputs.window_distinct(spark, folder))
    batch = metrics.with_rate_rounded(inputs.batch_distinct(spark, folder))
    columns = ["test_number", "rate", "min_ingest_ms", "end_ms"]
    return metrics.throughput_stretches(window.select(*columns).unionByName(batch.select(*columns)))


def fault_onset(spark: SparkSession, folder: str) -> DataFrame:
    """When a fault struck each run and when it was over, by what the job took in."""
    found = []
    for mode, results in ((WINDOW_MODE, inputs.window_distinct(spark, folder)), (BATCH_MODE, inputs.batch_distinct(spark, folder))):
        once = _runs_of(spark, folder, mode, results).drop("out_ms").distinct()
        found.append(once.select("test_number", "total_count", "min_ingest_ms"))
    return onset.fault_onset(found[0].unionByName(found[1]), inputs.runs(spark, folder))


def _runs_of(spark: SparkSession, folder: str, mode: str, rows: DataFrame) -> DataFrame:
    """The rows of runs whose job is ``mode``."""
    return rows.join(inputs.runs_of_mode(spark, folder, mode).select("test_number"), "test_number", "left_semi")


def _all_results(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["test_number", "min_log_ms", "min_ingest_ms", "end_ms", "out_ms"]
    return inputs.window_distinct(spark, folder).select(*cols).unionByName(inputs.batch_distinct(spark, folder).select(*cols))


def sink_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how long finished results took to land in the output log."""
    return metrics.delay_stats(_all_results(spark, folder), F.col("out_ms") - F.col("end_ms"))


def ingestion_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how long each result's earliest event waited before ingestion."""
    return metrics.delay_stats(_all_results(spark, folder), F.col("min_ingest_ms") - F.col("min_log_ms"))


# ---- reports ----------------------------------------------------------------


def window_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Windows where reported count and recount disagree, with the gap."""
    return reports.window_mismatches(validate_windows(spark, folder), inputs.runs(spark, folder))


def window_count_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, product and window: first reported count against the input count, where they differ."""
    return reports.window_count_gaps(
        aggregate.window_totals(inputs.purchases(spark, folder)), inputs.window_distinct(spark, folder)
    )


def window_watermark_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and window: input records the window job dropped as late or never reported."""
    totals = aggregate.window_totals(inputs.purchases(spark, folder))
    return reports.window_watermark_drops(totals, inputs.window_distinct(spark, folder))


def replay_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and micro-batch: how far ingestion lagged behind the newest record taken in."""
    return reports.replay_lag(inputs.batch_distinct(spark, folder))


def replayed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results emitted more than once with different output times."""
    return reports.replayed_results(inputs.window_distinct(spark, folder), inputs.batch_distinct(spark, folder))


def lost_results(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered input per run, product and time slot.

    Window-mode runs are checked against window results and batch-mode runs
    against batch results, so each run's records are decoded once.
    """
    window_runs = inputs.runs_of_mode(spark, folder, WINDOW_MODE)
    batch_runs = inputs.runs_of_mode(spark, folder, BATCH_MODE)
    by_time = reconcile.uncovered_by_time(
        inputs.purchases(spark, folder, distinct=False, runs=window_runs), inputs.window_results(spark, folder)
    )
    by_offset = reconcile.uncovered_by_offset(
        inputs.purchases(spark, folder, distinct=False, runs=batch_runs), inputs.batch_results(spark, folder)
    )
    return reports.lost_results(by_time, by_offset, inputs.runs(spark, folder))


def run_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: input span, records and achieved rate."""
    return reports.run_timeline(inputs.runs(spark, folder), decode.keyed_records(inputs.purchase_log(spark, folder)))


def result_series(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct results of each run as a numbered time series."""
    return reports.result_series(inputs.window_distinct(spark, folder), inputs.batch_distinct(spark, folder))


def _throughput_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput of each run from the results of its own mode."""
    window_runs = inputs.runs_of_mode(spark, folder, WINDOW_MODE).select("test_number")
    batch_runs = inputs.runs_of_mode(spark, folder, BATCH_MODE).select("test_number")
    return throughput_windows(spark, folder).join(window_runs, "test_number", "left_semi").unionByName(
        throughput_batches(spark, folder).join(batch_runs, "test_number", "left_semi")
    )


def throughput_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput by seconds since the start, the runs of each job and fault laid over one another."""
    return reports.throughput_profile(inputs.runs(spark, folder), _throughput_by_mode(spark, folder))


def longest_stall(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the longest time its job took in no input, and how many records waited meanwhile."""
    moments = None
    for mode, results in ((WINDOW_MODE, inputs.window_results), (BATCH_MODE, inputs.batch_results)):
        own = results(spark, folder).join(inputs.runs_of_mode(spark, folder, mode), "test_number", "left_semi")
        own = own.select("test_number", F.col("min_ingest_ms").alias("at_ms"))
        moments = own if moments is None else moments.unionByName(own)
    records = inputs.purchase_log(spark, folder).select(*RECORD_ID, epoch_ms("timestamp").alias("log_ms"))
    return reports.longest_stall(inputs.runs(spark, folder), moments, records)


_BACKFILLED = (
    "test_number bigint, partition int, key string, min_offset bigint, max_offset bigint, total_count bigint, "
    "total_number bigint, min_log_ms bigint, max_log_ms bigint, value string"
)


def backfill_batch_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Total the purchases of batch-mode runs that no result covers, as an addition to their output log.

    The old log stays as it is; a rerun replaces what it added to a run.
    """
    out = out or new_work_dir(spark, "backfill")
    runs = inputs.runs_of_mode(spark, folder, BATCH_MODE).select("test_number")
    seeds = decode.seed_batch_totals(inputs.purchases(spark, folder, runs=runs))
    results = _runs_of(spark, folder, BATCH_MODE, inputs.batch_distinct(spark, folder))
    now = now_ms()
    value = batch_result_json(product="key", min_ingest_ms=now, max_ingest_ms=now, end_ms=now)
    added = materialize(reconcile.uncovered_stretches(seeds, results).withColumn("value", value))
    write_runs({"batch_output_addition": added}, runs, out, ["test_number"])
    return read_runs(spark, out, "batch_output_addition", _BACKFILLED).drop("value")


def repair_window_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the window job's output log from the input: totals corrected, lost windows restored, repeats gone.

    The repaired log is stored per run under ``out``; repairing a run again
    replaces its rows.  The old log stays as it is.
    """
    out = out or new_work_dir(spark, "repaired-log")
    runs = inputs.runs_of_mode(spark, folder, WINDOW_MODE)
    totals = aggregate.window_totals(inputs.purchases(spark, folder, runs=runs))
    repaired = materialize(reports.repaired_windows(totals, inputs.window_results(spark, folder)))
    records = repaired.select(
        "test_number", F.col("product").alias("key"), window_result_json(min_ingest_ms=now_ms(), end_ms=now_ms()).alias("value")
    )
    write_runs({"window_output_log": records}, runs, out, ["test_number"])
    return repaired


def recount_by_partition(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each distinct batch result recounted within its product's own log partitions, and across all.

    Purchases that no result covers that way are written to ``out``.
    """
    out = out or new_work_dir(spark, "uncovered-purchases")
    purchases = materialize(reconcile.with_home(inputs.purchases(spark, folder, distinct=False)))
    results = materialize(inputs.batch_distinct(spark, folder))
    home = purchases.where("at_home")
    uncovered = reconcile.uncovered_by_offset(home, results).unionByName(decode.distinct_records(purchases.where("NOT at_home")))
    uncovered.select(*PURCHASE_COLUMNS).write.mode("errorifexists").parquet(f"{out}/{uuid.uuid4().hex}")
    own = reconcile.recount_by_offset(home, results).select(*BATCH_RESULT_FIELDS, "recount", F.lit(0).cast("long").alias("other"))
    any_ = reconcile.recount_by_offset(purchases, results).select(
        *BATCH_RESULT_FIELDS, F.lit(0).cast("long").alias("recount"), F.col("recount").alias("other")
    )
    return own.unionByName(any_).groupBy(*BATCH_RESULT_FIELDS).agg(
        F.sum("recount").alias("recount"), F.sum("other").alias("recount_any_partition")
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per run: volume, copies, replays, uncovered input, mismatches, worst latency.

    The input log is decoded once; each mode's results are recounted once, from the input of that mode's runs only.
    """
    decoded = materialize(inputs.purchases(spark, folder, distinct=False).drop("user_id", "created_ms", "key"))

    def purchases(mode: str) -> DataFrame:
        return _runs_of(spark, folder, mode, decoded)

    wd = materialize(inputs.window_distinct(spark, folder))
    bd = materialize(inputs.batch_distinct(spark, folder))
    by_time = materialize(reconcile.recount_by_time(purchases(WINDOW_MODE), wd))
    by_offset = materialize(reconcile.recount_by_offset(purchases(BATCH_MODE), bd))
    return reports.run_summary(
        inputs.runs(spark, folder),
        aggregate.input_count(decoded),
        reports.replayed_results(wd, bd),
        {
            WINDOW_MODE: (wd, by_time, reconcile.validate_windows(by_time)),
            BATCH_MODE: (bd, by_offset, reconcile.validate_batches(by_offset)),
        },
    )


def fault_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode and fault: loss, duplication and miscounts over all runs."""
    return reports.fault_comparison(run_summary(spark, folder))


# ---- whole audits -----------------------------------------------------------

_VALIDATE_COLS = audit_ops.VALIDATION_COLUMNS
_METRIC_TABLES = ("spark_validate", "spark_throughput", "spark_latency")


def audit_mode(spark: SparkSession, folder: str, mode: str, out: str | None = None) -> str:
    """Audit every run of ``mode`` and store its metric tables under ``out``.

    Output records of the wrong shape, mode or run are rejected and stored
    in ``rejected_records``, never counted.  Returns the metric folder.
    """
    if mode not in (WINDOW_MODE, BATCH_MODE):
        raise ValueError(f"unknown mode {mode!r}")
    out = out or new_work_dir(spark, "run-metrics")
    source = "window_output_log" if mode == WINDOW_MODE else "batch_output_log"
    log_in = inputs.purchase_log(spark, folder)
    if mode == BATCH_MODE:
        # The input is read twice (recount and uncovered input): decode it once.
        ids = inputs.runs_of_mode(spark, folder, mode).select("test_number")
        decoded = materialize(decode.decode_purchases(log_in.join(ids, "test_number", "left_semi"), distinct=False))
        tables = audit_ops.audit_run(
            log_in, read_log(spark, folder, source), inputs.runs(spark, folder), mode, purchases=decoded
        )
        lost = reconcile.uncovered_by_offset(decoded, tables["results"])
        counts = ids.join(lost.groupBy("test_number").count(), "test_number", "left").orderBy("test_number")
        for row in counts.toLocalIterator():
            log.warning("run %s: %s input purchases covered by no batch result", row["test_number"], row["count"] or 0)
    else:
        tables = audit_ops.audit_run(log_in, read_log(spark, folder, source), inputs.runs(spark, folder), mode)
    write_runs({k: tables[k] for k in _METRIC_TABLES}, inputs.runs_of_mode(spark, folder, mode), out, ["job", "fault", "test_number"])
    (
        tables["rejected_records"]
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .parquet(f"{out}/rejected_records")
    )
    return out


_STORED_SCHEMAS = {
    "spark_validate": "timestamp timestamp, output_number bigint, purchases_number bigint, "
    "job string, fault string, test_number bigint",
    "spark_throughput": "timestamp timestamp, throughput bigint, job string, fault string, test_number bigint",
}


def _stored(spark: SparkSession, out: str, table: str, mode: str) -> DataFrame:
    """A stored metric table's rows of ``mode``; empty when no run has rows yet."""
    return read_runs(spark, out, table, _STORED_SCHEMAS[table]).where(F.col("job") == mode)


def audit_window_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit all window-mode runs; returns the stored validation rows."""
    out = audit_mode(spark, folder, WINDOW_MODE, out)
    return _stored(spark, out, "spark_validate", WINDOW_MODE).select(*_VALIDATE_COLS)


def audit_batch_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit all batch-mode runs; returns the stored validation rows."""
    out = audit_mode(spark, folder, BATCH_MODE, out)
    return _stored(spark, out, "spark_validate", BATCH_MODE).select(*_VALIDATE_COLS)


def store_run_metrics(spark: SparkSession, folder: str, out: str | None = None, rounds: int = 2) -> DataFrame:
    """Audit every run ``rounds`` times into one metric store; returns spark_throughput.

    Each audit replaces its runs' partitions, so the stored tables hold
    every run's rows once however often it was audited.
    """
    out = out or new_work_dir(spark, "run-metrics")
    for _ in range(rounds):
        audit_mode(spark, folder, WINDOW_MODE, out)
        audit_mode(spark, folder, BATCH_MODE, out)
    window = _stored(spark, out, "spark_throughput", WINDOW_MODE)
    batch = _stored(spark, out, "spark_throughput", BATCH_MODE)
    return window.unionByName(batch).select("timestamp", "throughput", "job", "fault", "test_number")
