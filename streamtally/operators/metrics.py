"""Per-result rates, per-second throughput and latencies of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import floor_div, second_timestamp, trunc_div

ROUND_UP_AFTER_MS = 650


def _dur() -> F.Column:
    return F.col("end_ms") - F.col("min_ingest_ms")


def with_rate_floor(results: DataFrame) -> DataFrame:
    """Window mode: count divided by whole seconds of processing (0 s counts as 1)."""
    d = trunc_div(_dur(), F.lit(1000))
    d = F.when(d == 0, F.lit(1)).otherwise(d)
    return results.withColumn("dur", _dur()).withColumn("rate", trunc_div(F.col("total_count"), d))


def with_rate_rounded(results: DataFrame, round_up_after_ms: int = ROUND_UP_AFTER_MS) -> DataFrame:
    """Batch mode: as the floor rate, but a remainder over 650 ms adds a second."""
    dur = _dur()
    d = trunc_div(dur, F.lit(1000))
    d = F.when(d == 0, F.lit(1)).when(dur % 1000 > round_up_after_ms, d + 1).otherwise(d)
    return results.withColumn("dur", dur).withColumn("rate", trunc_div(F.col("total_count"), d))


def throughput(rated: DataFrame) -> DataFrame:
    """Per run and clock second, the sum of rates of results active in it.

    A result is active in every second s with
    ``min_ingest_ms div 1000 <= s < end_ms div 1000``; a result inside one
    clock second adds nothing and idle seconds have no row.
    """
    lo = floor_div("min_ingest_ms", 1000)
    hi = floor_div("end_ms", 1000)
    seconds = F.when(hi > lo, F.sequence(lo, hi - 1))
    return (
        rated.select("test_number", "rate", F.explode(seconds).alias("second"))
        .groupBy("test_number", "second")
        .agg(F.sum("rate").cast("long").alias("throughput"))
        .select("test_number", F.timestamp_seconds("second").alias("timestamp"), "throughput")
    )


def throughput_stretches(rated: DataFrame) -> DataFrame:
    """The throughput of each run as stretches of seconds in which it stays the same.

    A sweep over the seconds at which results begin and end to be active, so a
    result costs two rows however long it lasts.  Each second from
    ``from_second`` to before ``to_second`` has the ``throughput`` that
    ``throughput`` gives it; seconds without an active result are left out.
    """
    lo, hi = floor_div("min_ingest_ms", 1000), floor_div("end_ms", 1000)
    ends = F.array(
        F.struct(lo.alias("second"), F.col("rate").alias("change"), F.lit(1).alias("active")),
        F.struct(hi.alias("second"), (-F.col("rate")).alias("change"), F.lit(-1).alias("active")),
    )
    turns = rated.where(hi > lo).select("test_number", F.inline(ends)).groupBy("test_number", "second")
    turns = turns.agg(F.sum("change").alias("change"), F.sum("active").alias("active"))
    so_far = Window.partitionBy("test_number").orderBy("second")
    levels = turns.select("test_number", "second", F.sum("change").over(so_far).alias("throughput"), (F.sum("active").over(so_far) > 0).alias("busy"))
    before = [F.lag(c).over(so_far) for c in ("throughput", "busy")]
    changed = levels.withColumn("same", F.col("throughput").eqNullSafe(before[0]) & F.col("busy").eqNullSafe(before[1])).where("NOT same")
    stretches = changed.withColumn("to_second", F.lead("second").over(so_far)).where("busy")
    return stretches.select("test_number", F.col("second").alias("from_second"), "to_second", F.col("throughput").cast("long").alias("throughput"))


def latency(results: DataFrame, carry: list[str]) -> DataFrame:
    """End-to-end (oldest event to output) and processing latency per result."""
    return results.select(
        "test_number",
        *carry,
        (F.col("out_ms") - F.col("min_log_ms")).alias("end_to_end_latency"),
        (F.col("out_ms") - F.col("min_ingest_ms")).alias("processing_latency"),
        second_timestamp("min_log_ms").alias("output_timestamp"),
    )


def label_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach job and fault of the run; rows of unknown runs are left out."""
    return rows.join(runs.select("test_number", "job", "fault"), "test_number", "inner")


def latency_quantiles(latencies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of end-to-end latency per run (rank error 1/accuracy)."""
    q = F.percentile_approx("end_to_end_latency", [0.5, 0.95, 0.99], accuracy)
    return (
        latencies.groupBy("test_number")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "test_number",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p95"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def delay_stats(results: DataFrame, delay: F.Column) -> DataFrame:
    """Per run: number of results and min, max and mean of ``delay``."""
    return (
        results.select("test_number", delay.alias("d"))
        .groupBy("test_number")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.min("d").alias("min_delay"),
            F.max("d").alias("max_delay"),
            F.avg("d").alias("avg_delay"),
        )
    )


QUANTILES = (0.5, 0.95, 0.99)
SKETCH_SIZE = 2000  # a rank is off by about 0.2 % at most


def summarise_latencies(latencies: DataFrame) -> DataFrame:
    """Per run, the number of latencies and a KLL sketch of them, whose size stays bounded."""
    known = latencies.where(F.col("end_to_end_latency").isNotNull())
    sketch = F.kll_sketch_agg_bigint("end_to_end_latency", F.lit(SKETCH_SIZE))
    return known.groupBy("test_number").agg(F.count("*").alias("n"), sketch.alias("sketch"))


def latency_by_fault(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Median and high latencies of all runs of each job and fault, from their summaries alone."""
    merged = label_run(summaries, runs).groupBy("job", "fault")
    merged = merged.agg(F.count("*").alias("n_runs"), F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in QUANTILES]
    return merged.select("job", "fault", "n_runs", "n", *found)
