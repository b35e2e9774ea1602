"""Streaming jobs replayed from the archived input log."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clocks import floor_div
from ..operators import aggregate, decode, reconcile
from ..schemas import BATCH_MODE, LOG_SCHEMA, WINDOW_MODE
from ..session import materialize, new_work_dir, stream_session
from ..sources.replay import log_stream, slot_stream, stage_records
from ..sources.sinks import make_folder, read_output_log
from ..sources.tables import read_log
from ..streaming import late_records, lateness, live_test, result_watch
from ..streaming.batch_job import start_batch_job
from ..streaming.window_job import run_window_job
from . import inputs
from .generation import paced_purchases

# Replays take in everything that is staged and end.
ALL_NOW = {"availableNow": True}

WINDOW_COLUMNS = [
    "test_number",
    "product",
    "window_start",
    "window_end",
    "total_count",
    "total_number",
    "min_log_ms",
]
BATCH_COLUMNS = [
    "test_number",
    "batch_id",
    "key",
    "total_count",
    "total_number",
    "min_log_ms",
    "max_log_ms",
    "min_offset",
    "max_offset",
]


def _window_sink(spark: SparkSession, sink: str) -> DataFrame:
    return decode.decode_window_results(read_output_log(spark, sink))


def _batch_sink(spark: SparkSession, sink: str) -> DataFrame:
    rows = decode.decode_batch_results(read_output_log(spark, sink))
    return rows.withColumn("batch_id", floor_div("min_log_ms", 10000)).withColumnRenamed("product", "key")


def window_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Window mode end to end over the whole input log, as one stream with one watermark."""
    work = new_work_dir(spark, "window-job")
    stage_records(inputs.purchase_log(spark, folder), f"{work}/source")
    run_window_job(spark, log_stream(spark, f"{work}/source"), f"{work}/sink", f"{work}/checkpoint")
    return _window_sink(spark, f"{work}/sink").select(*WINDOW_COLUMNS, "min_ingest_ms", "end_ms")


def stream_window_totals(spark: SparkSession, folder: str, parallel: int = 4, **windows: str) -> DataFrame:
    """Window mode with each run replayed as its own stream and watermark, ``parallel`` of them at a time."""
    work = new_work_dir(spark, "window-per-run")
    stage_records(inputs.purchase_log(spark, folder), f"{work}/source")
    session = stream_session(spark, parallel)

    def replay(run: int) -> None:
        source = log_stream(session, f"{work}/source/run={run}")
        run_window_job(session, source, f"{work}/sink/run={run}", f"{work}/checkpoint/run={run}", **windows)

    run_ids = [r[0] for r in inputs.purchase_log(spark, folder).select("test_number").distinct().collect()]
    with ThreadPoolExecutor(parallel) as streams:
        list(streams.map(replay, run_ids))
    if not run_ids:
        return decode.decode_window_results(read_output_log(spark, f"{work}/sink")).select(*WINDOW_COLUMNS)
    sink = spark.read.parquet(f"{work}/sink").select(*LOG_SCHEMA.fieldNames())
    return decode.decode_window_results(sink).select(*WINDOW_COLUMNS)


def sliding_window_totals(spark: SparkSession, folder: str, size_ms: int = 5000, slide_ms: int = 1000, delay_ms: int = 2000) -> DataFrame:
    """Purchases and units over the last five seconds, renewed every second, each run as its own stream."""
    windows = {"size": size_ms, "slide": slide_ms, "delay": delay_ms}
    return stream_window_totals(spark, folder, **{k: f"{v} milliseconds" for k, v in windows.items()})


def _default_window_run(spark: SparkSession, folder: str) -> int:
    row = inputs.runs(spark, folder).where(F.col("job") == WINDOW_MODE).agg(F.min("test_number")).first()
    if row is None or row[0] is None:
        raise ValueError("no window-mode run to replay")
    return int(row[0])


def window_totals_restart(spark: SparkSession, folder: str, run: int | None = None) -> DataFrame:
    """Replay one window-mode run in two triggers, stopping and restarting between them."""
    run = run if run is not None else _default_window_run(spark, folder)
    work = new_work_dir(spark, "window-restart")
    log = inputs.purchase_log(spark, folder).where(F.col("test_number") == run)
    recs = decode.distinct_records(log)
    split = lateness.split_in_two_triggers(recs).select(*LOG_SCHEMA.fieldNames(), "trigger")
    source, sink, checkpoint = f"{work}/source", f"{work}/sink", f"{work}/checkpoint"
    for t in (1, 2):
        split.where(F.col("trigger") == t).drop("trigger").write.parquet(f"{source}/trigger={t}")
        run_window_job(spark, log_stream(spark, source), sink, checkpoint)
    return _window_sink(spark, sink).select(*WINDOW_COLUMNS)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Records a 2-second watermark drops when each run arrives in two triggers."""
    recs = inputs.purchases(spark, folder)
    dropped = lateness.dropped_in_second_trigger(lateness.split_in_two_triggers(recs))
    return dropped.select("test_number", "partition", "offset", "product", "log_ms")


def batch_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch mode end to end: one micro-batch per 10-second log-time slot."""
    work = new_work_dir(spark, "batch-job")
    stage_records(inputs.purchase_log(spark, folder), f"{work}/source", slot_ms=10000)
    q = start_batch_job(slot_stream(spark, f"{work}/source"), f"{work}/sink", f"{work}/checkpoint", ALL_NOW)
    q.awaitTermination()
    return _batch_sink(spark, f"{work}/sink").select(*BATCH_COLUMNS, "min_ingest_ms", "max_ingest_ms", "end_ms")


def batch_totals_restart(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Batch mode stopped while writing micro-batch ``stop_after`` and restarted from its checkpoint."""
    work = new_work_dir(spark, "batch-restart")
    source, sink, checkpoint = f"{work}/source", f"{work}/sink", f"{work}/checkpoint"
    stage_records(inputs.purchase_log(spark, folder), source, slot_ms=10000)
    if stop_after is None:
        n_batches = spark.read.parquet(source).select("slot").distinct().count()
        stop_after = n_batches // 2
    q = start_batch_job(slot_stream(spark, source), sink, checkpoint, ALL_NOW, fail_in_batch=stop_after)
    try:
        q.awaitTermination()
    except StreamingQueryException as err:
        # Only the injected stop is expected; any other failure is real.
        if "stopped while writing micro-batch" not in str(err):
            raise
    q = start_batch_job(slot_stream(spark, source), sink, checkpoint, ALL_NOW)
    q.awaitTermination()
    return _batch_sink(spark, sink).select(*BATCH_COLUMNS)


def live_fault_test(spark: SparkSession, folder: str, n: int = 10_000_000, seed: int = 0, rows_per_second: int = 150_000) -> DataFrame:
    """Publish ``n`` paced purchases, total them live with both jobs, each restarted once, and audit both.

    One row per job: what it reported against what the log holds, and the
    purchases that none of its results covers.
    """
    work = new_work_dir(spark, "live-test")
    live_test.run_live_test(paced_purchases(spark, folder, n, seed, rows_per_second), n, work)
    purchases = materialize(decode.decode_purchases(read_output_log(spark, f"{work}/log"), distinct=False))
    windows = aggregate.distinct_window_results(decode.decode_window_results(read_output_log(spark, f"{work}/{WINDOW_MODE}")))
    batches = aggregate.distinct_batch_results(decode.decode_batch_results(read_output_log(spark, f"{work}/{BATCH_MODE}")))
    audits = {
        WINDOW_MODE: (reconcile.recount_by_time(purchases, windows), reconcile.uncovered_by_time(purchases, windows)),
        BATCH_MODE: (reconcile.recount_by_offset(purchases, batches), reconcile.uncovered_by_offset(purchases, batches)),
    }
    rows = []
    for mode, (recounted, uncovered) in audits.items():
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in (("total_count", "output_number"), ("recount", "purchases_number"))]
        reported = recounted.agg(F.count("*").alias("n_results"), *sums)
        one = reported.join(purchases.agg(F.count("*").alias("n_published")), F.lit(True)).join(uncovered.agg(F.count("*").alias("n_uncovered")), F.lit(True))
        rows.append(one.select(F.lit(mode).alias("job"), "n_published", "n_results", "output_number", "purchases_number", "n_uncovered"))
    return rows[0].unionByName(rows[1])


def results_feed(spark: SparkSession, folder: str, delay_ms: int = 120_000) -> DataFrame:
    """The results of both jobs as a feed in which each appears once, though the output logs repeat them."""
    work, session = new_work_dir(spark, "results-feed"), late_records.stateful_session(spark)
    names = ("window_output_log", "batch_output_log")
    logs = [log_stream(session, stage_records(read_log(spark, folder, name), f"{work}/{name}")) for name in names]
    return _run_to_files(spark, result_watch.results_feed(*logs, delay_ms), f"{work}/feed", f"{work}/checkpoint", result_watch.FEED)


def overdue_results(spark: SparkSession, folder: str, deadline_ms: int = 30_000, parallel: int = 4) -> DataFrame:
    """The products and windows of window-mode runs whose result was not in the output log in time.

    Each run is watched by a stream of its own, so its alerts depend on that run alone.
    """
    watch = lambda purchases, results: result_watch.overdue_results(purchases, results, deadline_ms)
    session = stream_session(spark, parallel)
    session.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    return _watch_runs(spark, session, folder, watch, result_watch.ALERTS, parallel)


def live_uncovered_purchases(spark: SparkSession, folder: str, parallel: int = 4) -> DataFrame:
    """The purchases of closed windows that no window result covers, found while both logs are read as streams."""
    schema = inputs.purchases(spark, folder).schema
    # Its state holds whole purchases, so each stream spreads them over all cores.
    return _watch_runs(spark, stream_session(spark), folder, result_watch.uncovered_purchases, schema, parallel)


def _watch_runs(
    spark: SparkSession,
    session: SparkSession,
    folder: str,
    watch: Callable[[DataFrame, DataFrame], DataFrame],
    schema: T.StructType | str,
    parallel: int,
) -> DataFrame:
    """What ``watch`` finds in the input and output log of each window-mode run, each run as streams of its own in ``session``."""
    work = new_work_dir(spark, "watched")
    runs = inputs.runs_of_mode(spark, folder, WINDOW_MODE).select("test_number")
    for name in ("purchase_log", "window_output_log"):
        stage_records(read_log(spark, folder, name).join(runs, "test_number", "left_semi"), f"{work}/{name}")

    def one(run: int) -> None:
        logs = []
        for name in ("purchase_log", "window_output_log"):
            make_folder(session, f"{work}/{name}/run={run}")  # a run may have no output
            logs.append(log_stream(session, f"{work}/{name}/run={run}"))
        _run_to_files(session, watch(*logs), f"{work}/found/run={run}", f"{work}/checkpoint/run={run}", schema)

    make_folder(session, f"{work}/found")
    with ThreadPoolExecutor(parallel) as streams:
        list(streams.map(one, [r[0] for r in runs.distinct().collect()]))
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/found")


def _run_to_files(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, schema: str) -> DataFrame:
    """Append what a stream yields from everything available now to Parquet files and read them back."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer.trigger(**ALL_NOW).start().awaitTermination()
    return spark.read.schema(schema).parquet(sink)
