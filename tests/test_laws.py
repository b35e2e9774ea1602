"""Laws the jobs must satisfy where no SQL states the result."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logs import ORIGIN, log_df, purchase_value
from streamtally.operators import aggregate, decode, encode, metrics, prefix, reconcile
from streamtally.plans import audit, inputs, streams, totals
from streamtally.schemas import WINDOW_RESULT_FIELDS


def test_recounts_and_uncovered_add_up_to_the_input(spark, small):
    n = inputs.purchases(spark, small).count()
    by_time = audit.recount_by_time(spark, small).agg(F.sum("recount")).first()[0]
    assert by_time + audit.uncovered_by_time(spark, small).count() == n
    by_offset = audit.recount_by_offset(spark, small).agg(F.sum("recount")).first()[0]
    assert by_offset + audit.uncovered_by_offset(spark, small).count() == n


def _as_log(encoded, with_partition=True):
    cols = [
        "test_number",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        (F.col("partition") if with_partition else F.lit(0)).alias("partition"),
        (F.col("offset") if with_partition else F.monotonically_increasing_id()).alias("offset"),
        F.timestamp_millis(F.col("out_ms") if "out_ms" in encoded.columns else F.lit(0)).alias("timestamp"),
    ]
    return encoded.select(*cols)


def test_purchase_encoding_round_trips(spark, odd):
    purchases = inputs.purchases(spark, odd)
    back = decode.decode_purchases(_as_log(encode.encode_purchases(purchases)))
    cols = ["test_number", "partition", "offset", "user_id", "product", "number", "created_ms"]
    assert same_rows(purchases.select(*cols), back)


def test_window_result_encoding_round_trips(spark, odd):
    distinct = inputs.window_distinct(spark, odd).drop("copies")
    back = decode.decode_window_results(_as_log(encode.encode_window_results(distinct), with_partition=False))
    assert same_rows(distinct, back)


def test_batch_result_encoding_round_trips(spark, odd):
    distinct = inputs.batch_distinct(spark, odd).drop("copies")
    back = decode.decode_batch_results(_as_log(encode.encode_batch_results(distinct), with_partition=False))
    assert same_rows(distinct, back)


def test_strict_decoding_passes_readable_records(spark, small):
    log = inputs.purchase_log(spark, small)
    readable = decode.decode_purchases(log).where(F.col("number").isNotNull()).select("test_number", "partition", "offset")
    good_log = log.join(readable, ["test_number", "partition", "offset"], "left_semi")
    strict = decode.decode_purchases_strict(good_log)
    permissive = decode.decode_purchases(good_log)
    assert same_rows(strict, permissive) and strict.count() == readable.count()


def same_rows(a, b):
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*a.columns).collect())


def _chi2_ok(counts: Counter, cells: int, n: int) -> bool:
    # Chi-square against uniform, compared with a normal approximation of the
    # 1% critical value.
    expected = n / cells
    stat = sum((counts.get(i, 0) - expected) ** 2 / expected for i in range(cells))
    dof = cells - 1
    critical = dof + 2.326 * math.sqrt(2 * dof) + 2.0
    return stat < critical


def test_two_level_running_max_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(p, o, rnd.randint(0, 10000)) for p in range(3) for o in range(500)]
    df = spark.createDataFrame(rows, "part long, offset long, v long")
    out = prefix.running_max_before(df, ["part"], "offset", "v", block=16).collect()
    got = {(r["part"], r["offset"]): r["prior_max"] for r in out}
    for p in range(3):
        best = None
        for o in range(500):
            assert got[(p, o)] == best
            v = rows[p * 500 + o][2]
            best = v if best is None else max(best, v)


def test_latency_quantiles_within_rank_tolerance(spark, small):
    lat = audit.latency_windows(spark, small).select("test_number", "end_to_end_latency").unionByName(
        audit.latency_batches(spark, small).select("test_number", "end_to_end_latency")
    )
    values = {}
    for r in lat.collect():
        values.setdefault(r["test_number"], []).append(r["end_to_end_latency"])
    for r in audit.latency_quantiles(spark, small).collect():
        vs = sorted(values[r["test_number"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_shoppers_estimate_within_tolerance(spark, small):
    approx = {(r["test_number"], r["product"]): r for r in totals.distinct_shoppers_approx(spark, small).collect()}
    exact = (
        inputs.purchases(spark, small)
        .where(F.col("product").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("test_number", "product")
        .agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("u"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r["test_number"], r["product"])]
        assert a["n_records"] == r["n"]
        assert a["users"] == r["u"] if r["u"] < 100 else abs(a["users"] - r["u"]) <= 0.05 * r["u"]


def test_result_series_is_numbered_in_time_order(spark, small):
    rows = audit.result_series(spark, small).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["test_number"], []).append(r)
    for run_rows in by_run.values():
        run_rows.sort(key=lambda r: r["seq"])
        assert [r["seq"] for r in run_rows] == list(range(1, len(run_rows) + 1))
        keys = [(r["time_ms"], r["product"] is not None, r["product"] or "", r["out_ms"]) for r in run_rows]
        assert keys == sorted(keys)


def test_runs_audit_alike_together_or_alone(spark, small):
    from streamtally.operators.audit import audit_run
    from streamtally.sources.tables import read_log

    log = inputs.purchase_log(spark, small)
    out = read_log(spark, small, "window_output_log")
    runs = inputs.runs(spark, small)
    together = audit_run(log, out, runs, "structured-streaming")
    for r in runs.where(F.col("job") == "structured-streaming").collect():
        alone = audit_run(log, out, runs.where(F.col("test_number") == r["test_number"]), "structured-streaming")
        for table in ("spark_validate", "spark_throughput", "spark_latency"):
            mine = together[table].where(F.col("test_number") == r["test_number"])
            assert same_rows(mine, alone[table])


def test_unknown_mode_is_rejected(spark, small):
    from streamtally.operators.audit import audit_run

    log = inputs.purchase_log(spark, small)
    with pytest.raises(ValueError):
        audit_run(log, log, inputs.runs(spark, small), "structured")
