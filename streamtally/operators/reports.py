"""Per-run reports built from the audit's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import floor_to
from ..schemas import BATCH_MODE, RECORD_ID, WINDOW_MODE
from .numbering import number_rows


def window_mismatches(validation: DataFrame, runs: DataFrame) -> DataFrame:
    """Validation rows whose reported count and recount disagree, with the gap."""
    return (
        validation.where(F.col("output_number") != F.col("purchases_number"))
        .join(runs.select("test_number", "job", "fault"), "test_number", "left")
        .select(
            "test_number",
            "job",
            "fault",
            "timestamp",
            "output_number",
            "purchases_number",
            (F.col("output_number") - F.col("purchases_number")).alias("gap"),
        )
    )


def _versions(distinct: DataFrame, mode: str, start: str, end: str, group: list[str]) -> DataFrame:
    return (
        distinct.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("out_ms").alias("first_out_ms"),
            F.max("out_ms").alias("last_out_ms"),
            (F.min("total_count") != F.max("total_count")).alias("counts_differ"),
            F.max(end).alias("_end"),
        )
        .where(F.col("n_versions") > 1)
        .select(
            F.lit(mode).alias("mode"),
            "test_number",
            "product",
            F.col(start).alias("range_start"),
            F.col(end if end in group else "_end").alias("range_end"),
            "n_versions",
            "first_out_ms",
            "last_out_ms",
            "counts_differ",
        )
    )


def replayed_results(window_distinct: DataFrame, batch_distinct: DataFrame) -> DataFrame:
    """Results emitted more than once with different output times, both modes."""
    windows = _versions(
        window_distinct, WINDOW_MODE, "window_start", "window_end", ["test_number", "product", "window_start"]
    )
    batches = _versions(
        batch_distinct,
        BATCH_MODE,
        "min_offset",
        "max_offset",
        ["test_number", "product", "min_offset", "max_offset"],
    )
    return windows.unionByName(batches)


def lost_results(uncovered_time: DataFrame, uncovered_offset: DataFrame, runs: DataFrame) -> DataFrame:
    """Uncovered purchases per run, product and time slot, by the run's mode."""
    jobs = runs.select("test_number", "job")

    def slots(rows: DataFrame, mode: str, slot_ms: int) -> DataFrame:
        return (
            rows.join(jobs.where(F.col("job") == mode), "test_number", "inner")
            .groupBy("test_number", "product", floor_to("log_ms", slot_ms).alias("slot_start"))
            .agg(
                F.count(F.lit(1)).alias("n_records"),
                F.sum(F.coalesce(F.col("number"), F.lit(0))).cast("long").alias("n_units"),
            )
            .select(F.lit(mode).alias("mode"), "test_number", "product", "slot_start", "n_records", "n_units")
        )

    return slots(uncovered_time, WINDOW_MODE, 5000).unionByName(slots(uncovered_offset, BATCH_MODE, 10000))


def run_timeline(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: input span, records, and achieved rate against the plan."""
    spans = records.groupBy("test_number").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("log_ms").alias("first_log_ms"),
        F.max("log_ms").alias("last_log_ms"),
    )
    j = runs.select("test_number", "job", "fault", "events_planned", "rows_per_second").join(
        spans, "test_number", "left"
    )
    n = F.coalesce(F.col("n_records"), F.lit(0))
    span = F.col("last_log_ms") - F.col("first_log_ms")
    return j.select(
        "test_number",
        "job",
        "fault",
        "events_planned",
        "rows_per_second",
        n.alias("n_records"),
        "first_log_ms",
        "last_log_ms",
        span.alias("span_ms"),
        F.when(span > 0, n * F.lit(1000.0) / span).alias("achieved_rate"),
        (n - F.col("events_planned")).alias("extra_records"),
    )


def result_series(window_distinct: DataFrame, batch_distinct: DataFrame) -> DataFrame:
    """Distinct results of each run as one time series, numbered by ``seq``."""
    cols = ["test_number", "time_ms", "product", "total_count", "end_ms", "out_ms"]
    w = window_distinct.select(F.lit(WINDOW_MODE).alias("mode"), F.col("window_start").alias("time_ms"), *[
        c for c in cols if c != "time_ms"
    ])
    b = batch_distinct.select(F.lit(BATCH_MODE).alias("mode"), F.col("min_ingest_ms").alias("time_ms"), *[
        c for c in cols if c != "time_ms"
    ])
    order = [F.col("time_ms").asc(), F.col("product").asc_nulls_first(), F.col("out_ms").asc()]
    numbered = number_rows(w.unionByName(b), order, ["test_number"], out="seq")
    return numbered.select("mode", "test_number", "seq", "time_ms", "product", "total_count", "end_ms", "out_ms").orderBy("test_number", "seq")


def run_summary(
    runs: DataFrame,
    counts: DataFrame,
    replays: DataFrame,
    by_mode: dict[str, tuple[DataFrame, DataFrame, DataFrame]],
) -> DataFrame:
    """One line per run: input volume, output damage and worst latency, by the run's mode.

    ``by_mode`` holds each mode's distinct results, the same results recounted
    from the input, and their validation.  Every input record is credited to
    one result or none, so what the recounts leave of the input is uncovered.
    """

    def damage(mode: str) -> DataFrame:
        distinct, recounted, validation = by_mode[mode]
        results = distinct.groupBy("test_number").agg(
            F.count(F.lit(1)).alias("n_results"),
            F.sum(F.col("copies") - 1).cast("long").alias("n_copies"),
            F.max(F.col("out_ms") - F.col("min_log_ms")).alias("max_latency"),
        )
        replayed = (
            replays.where(F.col("mode") == mode)
            .groupBy("test_number")
            .agg(F.sum(F.col("n_versions") - 1).cast("long").alias("n_replays"))
        )
        credited = recounted.groupBy("test_number").agg(F.sum("recount").alias("n_credited"))
        wrong = validation.groupBy("test_number").agg(
            F.count_if(F.col("output_number") != F.col("purchases_number")).alias("n_mismatched")
        )
        found = runs.where(F.col("job") == mode).select("test_number", F.lit(True).alias("audited"))
        for part in (results, replayed, credited, wrong):
            found = found.join(part, "test_number", "left")
        return found

    zero = F.lit(0).cast("long")
    lines = runs.join(counts.select("test_number", "n_records"), "test_number", "left").join(
        damage(WINDOW_MODE).unionByName(damage(BATCH_MODE)), "test_number", "left"
    )
    uncovered = F.when(F.col("audited"), F.col("n_records") - F.coalesce("n_credited", zero)).alias("n_uncovered")
    lines = lines.select("*", uncovered)
    numbers = ["n_records", "n_results", "n_copies", "n_replays", "n_uncovered", "n_mismatched"]
    return lines.select("test_number", "job", "fault", *[F.coalesce(c, zero).alias(c) for c in numbers], "max_latency")


def longest_stall(runs: DataFrame, moments: DataFrame, records: DataFrame) -> DataFrame:
    """Per run, the longest time without ingestion and the input records logged meanwhile.

    ``moments``: ingestion times (``test_number``, ``at_ms``) of the runs'
    results.  ``records`` may hold archive repeats.
    """
    in_order = Window.partitionBy("test_number").orderBy("at_ms")
    gaps = moments.distinct().withColumn("next_ms", F.lead("at_ms").over(in_order)).where("next_ms IS NOT NULL")
    # Of equal gaps the earliest wins: the smallest start, as the largest negative one.
    longest = F.max(F.struct((F.col("next_ms") - F.col("at_ms")).alias("stall_ms"), (-F.col("at_ms")).alias("before")))
    stalls = gaps.groupBy("test_number").agg(longest.alias("s")).select(
        "test_number", (-F.col("s.before")).alias("stall_start"), (F.col("s.stall_ms") - F.col("s.before")).alias("stall_end"), "s.stall_ms"
    )
    waiting = (
        records.join(stalls, "test_number")
        .where((F.col("log_ms") >= F.col("stall_start")) & (F.col("log_ms") < F.col("stall_end")))
        .select(*RECORD_ID)
        .distinct()
        .groupBy("test_number")
        .agg(F.count(F.lit(1)).alias("n_waiting"))
    )
    return (
        runs.select("test_number", "job", "fault")
        .join(stalls, "test_number")
        .join(waiting, "test_number", "left")
        .withColumn("n_waiting", F.coalesce("n_waiting", F.lit(0).cast("long")))
    )


def throughput_profile(runs: DataFrame, throughput: DataFrame) -> DataFrame:
    """Per job, fault and second since the start: throughput over all runs that last so long.

    Seconds without a throughput row count as 0 up to a run's last row.
    """
    started = runs.select("test_number", "job", "fault", F.unix_seconds("started_at").alias("start_s"))
    elapsed = F.unix_seconds("timestamp") - F.col("start_s")
    rows = throughput.join(started, "test_number").withColumn("elapsed_s", elapsed).where("elapsed_s >= 0")
    rows = rows.select("test_number", "job", "fault", "elapsed_s", "throughput")
    lengths = rows.groupBy("test_number", "job", "fault").agg(F.max("elapsed_s").alias("last_s"))
    idle = lengths.select(
        "test_number", "job", "fault", F.explode(F.sequence(F.lit(0).cast("long"), "last_s")).alias("elapsed_s"), F.lit(0).cast("long").alias("throughput")
    )
    series = rows.unionByName(idle).groupBy("test_number", "job", "fault", "elapsed_s").agg(F.sum("throughput").alias("throughput"))
    return series.groupBy("job", "fault", "elapsed_s").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("throughput") == 0).alias("n_idle"),
        F.avg("throughput").alias("mean_throughput"),
        F.min("throughput").alias("min_throughput"),
        F.max("throughput").alias("max_throughput"),
    )


def repaired_windows(totals: DataFrame, reported: DataFrame) -> DataFrame:
    """The true window totals with how each was reported: ``kept``, ``corrected`` or ``restored``."""
    key = ["test_number", "product", "window_start"]
    values = F.struct("total_count", "total_number")
    said = reported.groupBy(*key).agg(F.collect_set(values).alias("said"))
    true = totals.alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in key]
    status = F.when(F.col("r.said").isNull(), "restored").when(
        F.exists("r.said", lambda s: s["total_count"].eqNullSafe(F.col("t.total_count")) & s["total_number"].eqNullSafe(F.col("t.total_number"))),
        "kept",
    ).otherwise("corrected")
    return true.join(said.alias("r"), same, "left").select("t.*", status.alias("status"))


def fault_comparison(summary: DataFrame) -> DataFrame:
    """Per mode and fault label: loss, duplication and miscounts over all runs."""
    return (
        summary.groupBy("job", "fault")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.sum("n_records").cast("long").alias("n_records"),
            F.sum("n_uncovered").cast("long").alias("n_uncovered"),
            F.sum("n_replays").cast("long").alias("n_replays"),
            F.sum("n_copies").cast("long").alias("n_copies"),
            F.sum("n_mismatched").cast("long").alias("n_mismatched"),
            F.max("max_latency").alias("max_latency"),
        )
        .select(
            "job",
            "fault",
            "n_runs",
            "n_records",
            "n_uncovered",
            "n_replays",
            "n_copies",
            "n_mismatched",
            F.when(F.col("n_records") > 0, F.col("n_uncovered") / F.col("n_records")).alias("uncovered_share"),
            "max_latency",
        )
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Per run and log partition: records, share of the run, distinct keys and peak records per second.

    A partition carrying a hot product is the task a stream job waits for;
    this shows how uneven each run's partitions were.
    """
    per_second = records.groupBy("test_number", "partition", floor_to("log_ms", 1000).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    peaks = per_second.groupBy("test_number", "partition").agg(F.max("_n").alias("peak_per_second"))
    per_key = records.groupBy("test_number", "partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    loads = per_key.groupBy("test_number", "partition").agg(
        F.sum("_n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_keys")
    )
    run_totals = loads.groupBy("test_number").agg(F.sum("n_records").alias("_run"))
    return (
        loads.join(run_totals, "test_number")
        .join(peaks, ["test_number", "partition"])
        .select(
            "test_number",
            "partition",
            "n_records",
            (F.col("n_records") / F.col("_run")).alias("share"),
            "n_keys",
            "peak_per_second",
        )
    )


def window_count_gaps(totals: DataFrame, window_distinct: DataFrame) -> DataFrame:
    """Per run, product and window where the job's first reported count differs from the input.

    ``totals`` are the input's window totals, ``window_distinct`` the
    distinct results.  The first version (earliest output time) is compared;
    a window with input but no result has a null ``reported_count``.
    """
    keys = ["test_number", "product", "window_start"]
    none = F.lit(None).cast("long")
    # Only runs with window results: other runs had no window job to compare.
    totals = totals.join(window_distinct.select("test_number").distinct(), "test_number", "left_semi")
    inp = totals.select(*keys, F.col("total_count").alias("input_count"), none.alias("reported_count"), none.alias("n_versions"))
    rep = (
        window_distinct.groupBy(*keys)
        .agg(F.min(F.struct("out_ms", "total_count")).alias("_first"), F.count(F.lit(1)).alias("n_versions"))
        .select(*keys, none.alias("input_count"), F.col("_first.total_count").alias("reported_count"), "n_versions")
    )
    both = inp.unionByName(rep).groupBy(*keys).agg(
        F.coalesce(F.max("input_count"), F.lit(0)).cast("long").alias("input_count"),
        F.max("reported_count").alias("reported_count"),
        F.coalesce(F.max("n_versions"), F.lit(0)).cast("long").alias("n_versions"),
    )
    return both.where(
        F.col("reported_count").isNull() | (F.col("reported_count") != F.col("input_count"))
    ).withColumn("gap", F.col("reported_count") - F.col("input_count"))


def window_watermark_drops(totals: DataFrame, window_distinct: DataFrame) -> DataFrame:
    """Per run and window, input records against reported ones, for runs with window results.

    Of several results of a window and product the earliest counts, on ties the
    largest.  ``dropped`` is the gap where a product has a result, ``unreported``
    the input of products that have none.
    """
    key = ["test_number", "window_start", "product"]
    best = F.min_by("total_count", F.struct("out_ms", -F.col("total_count")))
    results = window_distinct.groupBy(*key).agg(best.alias("reported"), F.lit(True).alias("has_result"))
    inputs = totals.join(window_distinct.select("test_number").distinct(), "test_number", "left_semi")
    inputs = inputs.select(*key, F.col("total_count").alias("input"))
    # A null product equals a null product, so both sides are stacked and grouped instead of joined.
    both = inputs.unionByName(results, allowMissingColumns=True).groupBy(*key)
    both = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("input", "reported")], F.max("has_result").alias("has_result"))
    gap = F.when(F.col("has_result"), F.col("input") - F.col("reported")).otherwise(0)
    missing = F.when(F.col("has_result").isNull(), F.col("input")).otherwise(0)
    return both.groupBy("test_number", "window_start").agg(
        F.sum("input").alias("input_count"),
        F.sum("reported").alias("reported_count"),
        F.sum(gap).alias("dropped"),
        F.sum(missing).alias("unreported"),
    )


def replay_lag(batch_distinct: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Per run and micro-batch, how far ingestion lagged behind the newest record taken in.

    Results carry no batch number: a new micro-batch begins where the next
    ingestion time is more than ``gap_ms`` later.  Replays count once.
    """
    fields = [c for c in batch_distinct.columns if c not in ("out_ms", "copies")]
    once = batch_distinct.select(*fields).distinct()
    # One row per run and ingestion time; windows then run over micro-batches, not results.
    per_time = once.groupBy("test_number", "min_ingest_ms").agg(
        F.count("*").alias("n_results"),
        F.sum("total_count").alias("n_records"),
        F.max("max_log_ms").alias("newest_log_ms"),
        F.max("max_ingest_ms").alias("ingest_ms"),
    )
    in_order = Window.partitionBy("test_number").orderBy("min_ingest_ms")
    later = F.col("min_ingest_ms") - F.lag("min_ingest_ms").over(in_order)
    begins = per_time.withColumn("begins", F.when(later.isNull() | (later > gap_ms), 1).otherwise(0))
    numbered = begins.withColumn("batch_no", F.sum("begins").over(in_order))
    return (
        numbered.groupBy("test_number", "batch_no")
        .agg(
            F.sum("n_results").alias("n_results"),
            F.sum("n_records").alias("n_records"),
            F.max("newest_log_ms").alias("newest_log_ms"),
            F.max("ingest_ms").alias("ingest_ms"),
        )
        .withColumn("lag_ms", F.col("ingest_ms") - F.col("newest_log_ms"))
    )
