"""Checks and reports on small hand-worked inputs (all values made up for the tests)."""

import datetime as dt

from logs import ORIGIN, batch_result_value, log_df, purchase_value, window_result_value
from streamtally.operators import aggregate, decode, quality, reconcile, reports

WINDOW, BATCH = "structured-streaming", "streaming"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def runs(spark, *jobs):
    start = dt.datetime(2026, 3, 26, 12)
    data = [(i + 1, job, "no_fault", start) for i, job in enumerate(jobs)]
    return spark.createDataFrame(data, "test_number bigint, job string, fault string, started_at timestamp")


def test_ingestion_stamp_uses_the_given_clock(spark):
    log = log_df(spark, [(1, 0, 0, "A", "x", ORIGIN), (1, 0, 0, "A", "x", ORIGIN), (1, 0, 1, None, None, ORIGIN + 7)])
    assert rows(decode.stamp_ingestion(log, 123)) == [(1, 0, 0, "x", ORIGIN, 123), (1, 0, 1, None, ORIGIN + 7, 123)]


def test_producer_duplicates_need_equal_key_value_and_time(spark):
    log = log_df(spark, [
        (1, 0, 3, "A", "x", 5), (1, 0, 9, "A", "x", 5), (1, 0, 9, "A", "x", 5),  # a retry, archived twice
        (1, 0, 4, None, "x", 5), (1, 0, 5, None, "x", 5),
        (1, 0, 6, "A", "x", 6), (1, 0, 7, "A", "y", 5), (1, 1, 3, "A", "x", 5),
        (1, 0, 10, "A", "", 5), (1, 0, 11, "A", "", 5), (1, 0, 12, "A", None, 5), (1, 0, 13, "A", None, 5),
    ])
    assert rows(quality.producer_duplicates(log)) == [(1, 0, 3, 2, "A", 5), (1, 0, 4, 2, None, 5)]


def purchases(spark, *values):
    """(run, partition, offset, product, number, log_ms)"""
    return decode.decode_purchases(log_df(spark, [(t, p, o, k, purchase_value(k, n), ms) for t, p, o, k, n, ms in values]), distinct=False)


def test_late_records_and_the_watermark_that_would_keep_them(spark):
    # The second and third record belong to the window that ends at 5000, 3000 ms before the first one's time.
    log = purchases(spark, (1, 0, 0, "A", 1, 8000), (1, 0, 1, "A", 1, 4999), (1, 0, 2, "B", 1, 4000), (1, 0, 2, "B", 1, 4000), (1, 1, 0, "A", 1, 0))
    late = quality.late_purchases(log.select("test_number", "partition", "offset", "log_ms"))
    assert rows(late) == [(1, 0, 1, 4999, 6000, 3001), (1, 0, 2, 4000, 6000, 4000)]
    choice = quality.watermark_choice(log, [0, 3000, 3001])
    assert rows(choice) == [(1, 0, 4, 2, 0.5, 2), (1, 3000, 4, 2, 0.5, 2), (1, 3001, 4, 0, 0.0, 0)]


def test_overlapping_windows_count_a_record_in_each(spark):
    log = purchases(spark, (1, 0, 0, "A", 2, 4999), (1, 0, 1, "A", 3, 6000))
    got = rows(aggregate.window_totals(log, 5000, 2500), "window_start", "window_end", "total_count", "total_number", "min_log_ms")
    assert got == [(0, 5000, 1, 2, 4999), (2500, 7500, 2, 5, 4999), (5000, 10000, 1, 3, 6000)]
    gaps = aggregate.window_totals(log, 1000, 3000)
    assert rows(gaps, "window_start", "total_count") == [(6000, 1)]


def test_ingestion_keeps_raw_values_of_unreadable_records_only(spark):
    good, bad = purchase_value("A", 1), '{"product":"A"}'
    log = log_df(spark, [(1, 0, 0, "A", good, 1), (1, 0, 0, "A", good, 1), (1, 0, 4, "A", good, 9), (1, 0, 5, None, good, 9), (1, 1, 6, "A", good, 9),
                         (1, 0, 7, "A", bad, 9), (1, 0, 8, "A", bad, 9), (1, 0, 9, "A", None, 9)])
    got = rows(decode.decode_for_ingestion(log), "partition", "offset", "is_retry", "reason", "value")
    assert got == [
        (0, 0, False, None, None), (0, 4, True, None, None), (0, 5, False, None, None),
        (0, 7, False, "no_number", bad), (0, 8, False, "no_number", bad), (0, 9, False, "unreadable", None), (1, 6, False, None, None),
    ]


def batch_results(spark, *results):
    """(run, offset, product, count, min_offset, max_offset, out_ms)"""
    values = [(t, 0, o, p, batch_result_value(p, n, n, 0, 0, lo, hi), ms) for t, o, p, n, lo, hi, ms in results]
    return aggregate.distinct_batch_results(decode.decode_batch_results(log_df(spark, values)))


def test_equal_offsets_of_a_foreign_partition_are_not_at_home(spark):
    # Record 1 of partition 1 names product A in its payload, but its key is B: A's range doesn't speak of it.
    log = log_df(spark, [(1, 0, 1, "A", purchase_value("A", 1), 5), (1, 1, 1, "B", purchase_value("A", 1), 5), (1, 1, 2, "B", purchase_value("B", 1), 5)])
    marked = reconcile.with_home(decode.decode_purchases(log))
    assert rows(marked, "partition", "offset", "at_home") == [(0, 1, True), (1, 1, False), (1, 2, True)]
    results = batch_results(spark, (1, 0, "A", 1, 0, 3, 10))
    assert rows(reconcile.recount_by_offset(marked, results), "recount") == [(2,)]
    assert rows(reconcile.recount_by_offset(marked.where("at_home"), results), "recount") == [(1,)]


def test_run_summary_counts_damage_by_mode(spark):
    log = purchases(spark, (1, 0, 0, "A", 1, 0), (1, 0, 1, "A", 1, 6000), (2, 0, 0, "A", 1, 0), (2, 0, 1, "A", 1, 1), (2, 0, 2, "B", 1, 2), (3, 0, 0, "A", 1, 0))
    value = window_result_value("A", 0, 2, 2, 0, 10, 20)
    window_log = log_df(spark, [(1, 0, 0, "A", value, 100), (1, 0, 1, "A", value, 100), (1, 0, 2, "A", value, 900)])
    windows = aggregate.distinct_window_results(decode.decode_window_results(window_log))
    batches = batch_results(spark, (2, 0, "A", 2, 0, 1, 50))
    by_time, by_offset = reconcile.recount_by_time(log, windows), reconcile.recount_by_offset(log, batches)
    summary = reports.run_summary(
        runs(spark, WINDOW, BATCH, "other", WINDOW),
        aggregate.input_count(log),
        reports.replayed_results(windows, batches),
        {WINDOW: (windows, by_time, reconcile.validate_windows(by_time)), BATCH: (batches, by_offset, reconcile.validate_batches(by_offset))},
    )
    # Run 1: one window, copied once and replayed once, reported as 2 + 2 purchases where 1 was sent.
    assert rows(summary.drop("job", "fault")) == [
        (1, 2, 2, 1, 1, 1, 1, 900), (2, 3, 1, 0, 0, 1, 0, 50), (3, 1, 0, 0, 0, 0, 0, None), (4, 0, 0, 0, 0, 0, 0, None),
    ]


def test_longest_stall_is_the_earliest_of_equal_gaps(spark):
    moments = spark.createDataFrame([(1, 100), (1, 100), (1, 400), (1, 700), (1, 750), (2, 5)], "test_number bigint, at_ms bigint")
    log = purchases(spark, (1, 0, 0, "A", 1, 99), (1, 0, 1, "A", 1, 100), (1, 0, 1, "A", 1, 100), (1, 0, 2, "A", 1, 399), (1, 0, 3, "A", 1, 400))
    got = reports.longest_stall(runs(spark, WINDOW, BATCH), moments, log)
    assert rows(got, "test_number", "stall_start", "stall_end", "stall_ms", "n_waiting") == [(1, 100, 400, 300, 2)]


def test_throughput_profile_counts_idle_seconds_of_running_runs(spark):
    start = dt.datetime(2026, 3, 26, 12)
    data = [(1, 0, 10), (1, 2, 30), (2, 0, 20), (2, -1, 99)]
    rates = spark.createDataFrame([(t, start + dt.timedelta(seconds=s), n) for t, s, n in data], "test_number bigint, timestamp timestamp, throughput bigint")
    got = reports.throughput_profile(runs(spark, WINDOW, WINDOW, WINDOW), rates)
    assert rows(got.drop("job", "fault")) == [(0, 2, 0, 15.0, 10, 20), (1, 1, 1, 0.0, 0, 0), (2, 1, 0, 30.0, 30, 30)]


def test_repaired_windows_tell_how_they_were_reported(spark):
    schema = "test_number bigint, product string, window_start bigint, total_count bigint, total_number bigint"
    true = spark.createDataFrame([(1, "A", 0, 3, 6), (1, None, 0, 0, None), (1, "A", 5, 2, 2), (1, "B", 5, 1, 1)], schema)
    said = spark.createDataFrame([(1, "A", 0, 2, 5), (1, "A", 0, 3, 6), (1, None, 0, 0, None), (1, "A", 5, 1, 2), (1, "C", 5, 1, 1)], schema)
    got = rows(reports.repaired_windows(true, said), "product", "window_start", "status")
    assert got == [("A", 0, "kept"), ("A", 5, "corrected"), ("B", 5, "restored"), (None, 0, "kept")]
