"""Worked examples on small hand-built logs (all values made up for the tests)."""

from logs import ORIGIN, batch_result_value, log_df, shared_input, window_result_value
from streamtally.functions.clocks import iso_to_ms
from streamtally.operators import aggregate, decode, metrics, reconcile


def collect_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _window_log(spark, results):
    rows = []
    for i, (product, start, count, number, out_ms) in enumerate(results):
        value = window_result_value(product, ORIGIN + start, count, number, ORIGIN + start, ORIGIN + 9000, ORIGIN + 9500)
        rows.append((1, 0, i, product, value, ORIGIN + out_ms))
    return log_df(spark, rows)


STREAM_RESULTS = [("A", 0, 3, 6, 10000), ("B", 0, 1, 1, 10000), ("A", 5000, 1, 4, 20000), ("B", 5000, 1, 5, 20000)]


def _window_audit(spark, results):
    purchases = decode.decode_purchases(shared_input(spark), distinct=False)
    distinct = aggregate.distinct_window_results(decode.decode_window_results(_window_log(spark, results)))
    v = reconcile.validate_windows(reconcile.recount_by_time(purchases, distinct))
    return sorted(
        (r["timestamp"].timestamp() * 1000 - ORIGIN, r["purchases_number"], r["output_number"]) for r in v.collect()
    )


def test_window_audit_counts_late_rows_and_replays(spark):
    assert _window_audit(spark, STREAM_RESULTS) == [(0, 5, 4), (5000, 2, 2)]
    copy = STREAM_RESULTS + [STREAM_RESULTS[2]]
    assert _window_audit(spark, copy) == [(0, 5, 4), (5000, 2, 2)]
    replay = STREAM_RESULTS + [("A", 5000, 1, 4, 50000)]
    assert _window_audit(spark, replay) == [(0, 5, 4), (5000, 2, 3)]


def test_window_audit_reports_uncovered_purchase(spark):
    purchases = decode.decode_purchases(shared_input(spark), distinct=False)
    results = decode.decode_window_results(_window_log(spark, STREAM_RESULTS))
    lost = reconcile.uncovered_by_time(purchases, results)
    assert [r["offset"] for r in lost.collect()] == [7]


def test_offset_audit_with_overlapping_ranges(spark):
    results = [
        ("A", 3, 0, 3, 100),
        ("A", 4, 0, 4, 200),
        ("B", 1, 2, 2, 100),
        ("B", 1, 5, 5, 200),
        ("B", 1, 5, 5, 200),
    ]
    rows = [
        (1, 0, i, p, batch_result_value(p, c, c, 0, 0, lo, hi), ORIGIN + out)
        for i, (p, c, lo, hi, out) in enumerate(results)
    ]
    decoded = decode.decode_batch_results(log_df(spark, rows))
    distinct = aggregate.distinct_batch_results(decoded)
    purchases = decode.decode_purchases(shared_input(spark), distinct=False)
    rc = reconcile.recount_by_offset(purchases, distinct)
    got = collect_set(rc, ["product", "min_offset", "max_offset", "recount"])
    assert got == [("A", 0, 3, 3), ("A", 0, 4, 1), ("B", 2, 2, 1), ("B", 5, 5, 1)]
    lost = reconcile.uncovered_by_offset(purchases, decoded)
    assert sorted(r["offset"] for r in lost.collect()) == [6, 7]


def test_rates_for_a_count_of_ten_thousand(spark):
    durs = [0, 700, 1650, 1651, 3000, 3651, -1500]
    df = spark.createDataFrame([(10000, 0, d) for d in durs], "total_count long, min_ingest_ms long, end_ms long")
    floor = [r["rate"] for r in metrics.with_rate_floor(df).orderBy("dur").collect()]
    rounded = [r["rate"] for r in metrics.with_rate_rounded(df).orderBy("dur").collect()]
    # ordered by dur: -1500, 0, 700, 1650, 1651, 3000, 3651
    assert floor == [-10000, 10000, 10000, 10000, 10000, 3333, 3333]
    assert rounded == [-10000, 10000, 10000, 10000, 5000, 3333, 2500]


def test_throughput_spreads_rates_over_active_seconds(spark):
    rows = [(1, 9000, 1000, 4000), (1, 1000, 2900, 4600), (1, 50, 5100, 5900), (1, 100, 6900, 8000)]
    df = spark.createDataFrame(rows, "test_number long, total_count long, min_ingest_ms long, end_ms long")

    def per_second(rated):
        return sorted((int(r["timestamp"].timestamp()), r["throughput"]) for r in metrics.throughput(rated).collect())

    assert per_second(metrics.with_rate_floor(df)) == [(1, 3000), (2, 4000), (3, 4000), (6, 100), (7, 100)]
    assert per_second(metrics.with_rate_rounded(df)) == [(1, 3000), (2, 3500), (3, 3500), (6, 100), (7, 100)]


def test_latency_of_one_result(spark):
    df = spark.createDataFrame([(1, 1200, 10000, 20000, 20350)], "test_number long, min_log_ms long, min_ingest_ms long, end_ms long, out_ms long")
    r = metrics.latency(df, []).first()
    assert (r["end_to_end_latency"], r["processing_latency"], int(r["output_timestamp"].timestamp())) == (19150, 10350, 1)


def test_permissive_decoding(spark):
    values = [
        '{"userId":1,"product":"A","number":2,"key":"A"}',
        "{bad",
        '{"product":"A","number":"3"}',
        "",
        None,
        '{"userId":"12","product":"B","number":null,"coupon":"' + "x" * 2000 + '"}',
    ]
    log = log_df(spark, [(1, 0, i, "A", v, ORIGIN) for i, v in enumerate(values)])
    got = [(r["product"], r["number"], r["user_id"]) for r in decode.decode_purchases(log).orderBy("offset").collect()]
    assert got == [("A", 2, 1), (None, None, None), ("A", None, None), (None, None, None), (None, None, None), ("B", None, None)]


def test_timestamp_parsing_with_offsets(spark):
    df = spark.createDataFrame([("2022-06-23T18:00:00.000+02:00",), ("2022-06-23T16:00:00.000Z",), ("nonsense",)], "s string")
    assert [r[0] for r in df.select(iso_to_ms("s")).collect()] == [1656000000000, 1656000000000, None]
