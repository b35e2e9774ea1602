"""Storing runs again replaces them completely; payload, offset and order rules of the logs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamtally.functions.codecs import batch_result_json
from streamtally.operators import decode, quality, reports
from streamtally.session import new_work_dir
from streamtally.sources.run_tables import read_runs, write_runs

SCHEMA = "test_number bigint, fault string, n bigint"


def store(spark, root, rows, runs, others=()):
    tables = {"a": spark.createDataFrame(rows, SCHEMA), "b": spark.createDataFrame(list(others), SCHEMA)}
    write_runs(tables, spark.createDataFrame([(r,) for r in runs], "test_number bigint"), root, ["fault", "test_number"])


def stored(spark, root, name="a"):
    return sorted(tuple(r) for r in read_runs(spark, root, name, SCHEMA).collect())


def test_a_changed_label_leaves_one_set_of_rows(spark):
    root = new_work_dir(spark, "runs")
    store(spark, root, [(1, "none", 5), (2, "none", 6)], [1, 2])
    store(spark, root, [(1, "broker stop", 5)], [1])
    assert stored(spark, root) == [(1, "broker stop", 5), (2, "none", 6)]


def test_a_run_without_rows_any_more_has_none(spark):
    root = new_work_dir(spark, "runs")
    store(spark, root, [(1, "none", 5)], [1], others=[(1, "none", 9)])
    store(spark, root, [], [1], others=[(1, "none", 9)])
    assert stored(spark, root) == [] and stored(spark, root, "b") == [(1, "none", 9)]


def test_a_failure_between_two_tables_changes_neither(spark):
    root = new_work_dir(spark, "runs")
    store(spark, root, [(1, "none", 5)], [1], others=[(1, "none", 7)])
    good = spark.createDataFrame([(1, "none", 50)], SCHEMA)
    fails = good.withColumn("n", F.raise_error(F.lit("no")).cast("bigint"))
    with pytest.raises(Exception, match="no"):
        write_runs({"a": good, "b": fails}, good, root, ["fault", "test_number"])
    assert stored(spark, root) == [(1, "none", 5)] and stored(spark, root, "b") == [(1, "none", 7)]


def purchase_log(spark, values, seconds=None):
    """A made-up log with one record per value."""
    at = dt.datetime(2026, 3, 26, 12)
    rows = [
        (1 + i % 2, b"A", None if v is None else v.encode(), "purchases", 0, i, at + dt.timedelta(seconds=(seconds or [0] * len(values))[i]))
        for i, v in enumerate(values)
    ]
    schema = "test_number bigint, key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    return spark.createDataFrame(rows, schema)


# Deliberately malformed payloads, made up for this test.
PAYLOADS = {
    '{"userId":1,"product":"A","number":2,"timestamp":3}': ("A", 2, None),
    "{'userId':1,'product':'A','number':2}": (None, None, "not_json"),
    '{"userId":1,"product":"A","number":2} xyz': (None, None, "not_json"),
    '{"userId":1,"product":5,"number":2}': (None, 2, "no_product"),
    '{"userId":1,"product":"A","number":"2"}': ("A", None, "no_number"),
    '{"userId":1,"product":"A","num': (None, None, "not_json"),
    "{}": (None, None, "no_product"),
    "": (None, None, "empty"),
}


def test_only_complete_json_objects_with_right_types_are_read(spark):
    log = purchase_log(spark, list(PAYLOADS))
    got = {r["offset"]: (r["product"], r["number"]) for r in decode.decode_purchases(log).collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == [p[:2] for p in PAYLOADS.values()]


@pytest.mark.parametrize("payload", list(PAYLOADS))
def test_each_payload_has_its_reason(spark, payload):
    found = [r["reason"] for r in quality.decode_errors(purchase_log(spark, [payload])).collect()]
    assert found == [r for r in [PAYLOADS[payload][2]] if r]


def test_strict_decoding_rejects_text_after_the_object(spark):
    with pytest.raises(Exception, match="unreadable purchase record"):
        decode.decode_purchases_strict(purchase_log(spark, ['{"product":"A","number":2} xyz'])).collect()


def test_batch_results_always_have_ten_fields(spark):
    row = spark.range(1).select(*[F.lit(None).cast("string").alias("product"), *[F.lit(1).cast("long").alias(c) for c in (
        "total_count", "total_number", "min_log_ms", "max_log_ms", "min_ingest_ms", "max_ingest_ms", "min_offset", "max_offset", "end_ms"
    )]])
    value = json.loads(row.select(batch_result_json()).first()[0])
    assert len(value) == 10 and value["product"] is None


def test_result_series_returns_rows_in_order(spark):
    schema = "test_number bigint, {} bigint, product string, total_count bigint, end_ms bigint, out_ms bigint"
    rows = [(2 - i % 2, 5 * (i * 7 % 10), "A", 1, 1, i) for i in range(30)]
    windows = spark.createDataFrame(rows, schema.format("window_start")).repartition(5)
    batches = spark.createDataFrame([], schema.format("min_ingest_ms"))
    got = [(r["test_number"], r["seq"]) for r in reports.result_series(windows, batches).collect()]
    assert got == sorted(got) and len(got) == 30


def test_watermark_drops_split_the_gap(spark):
    totals = spark.createDataFrame([(1, 0, "A", 10), (1, 0, None, 4), (1, 5, "B", 3), (2, 0, "A", 9)], "test_number bigint, window_start bigint, product string, total_count bigint")
    results = spark.createDataFrame([(1, 0, "A", 8, 50), (1, 0, "A", 9, 60), (1, 0, None, 4, 50)], "test_number bigint, window_start bigint, product string, total_count bigint, out_ms bigint")
    got = sorted(tuple(r) for r in reports.window_watermark_drops(totals, results).collect())
    assert got == [(1, 0, 14, 12, 2, 0), (1, 5, 3, 0, 0, 3)]


def test_replay_lag_finds_micro_batches_by_ingestion_time(spark):
    schema = "test_number bigint, product string, total_count bigint, max_log_ms bigint, min_ingest_ms bigint, max_ingest_ms bigint, out_ms bigint, copies bigint"
    rows = [(1, "A", 3, 90, 100, 100, 1, 1), (1, "A", 3, 90, 100, 100, 2, 1), (1, "B", 2, 95, 5100, 5100, 1, 1), (1, "A", 1, 12000, 10101, 10101, 1, 1)]
    got = sorted(tuple(r) for r in reports.replay_lag(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 1, 2, 5, 95, 5100, 5005), (1, 2, 1, 1, 12000, 10101, -1899)]
