"""Payloads that begin like a good record but aren't one JSON object, made up for these tests."""

import pytest
from pyspark.errors import PySparkException

from logs import ORIGIN, batch_result_value, log_df, purchase_value, window_result_value
from streamtally.operators import decode
from streamtally.operators.quality import check_output_log, decode_errors

TAILS = [" xyz}", "] xyz}", ",{}] xyz}", "}", "}] }", ',"w":{"b":1}']


def broken(value):
    return [value + tail for tail in TAILS] + [value + value, f"[{value}]", value[:-1], value.replace('"', "'")]


def records(spark, values):
    return log_df(spark, [(1, 0, i, "A", v, ORIGIN) for i, v in enumerate(values)])


def test_purchases(spark):
    good = purchase_value("A]", 2, extra={"coupon": ["}]"]})
    bad = broken(good)
    log = records(spark, [good, *bad])
    rows = {r["offset"]: (r["user_id"], r["product"], r["number"]) for r in decode.decode_purchases(log).collect()}
    assert rows == {0: (1, "A]", 2)} | {i: (None, None, None) for i in range(1, len(bad) + 1)}
    assert [(r["reason"], r["n_records"]) for r in decode_errors(log).collect()] == [("not_json", len(bad))]
    assert decode.decode_purchases_strict(records(spark, [good])).count() == 1
    for value in bad:
        with pytest.raises(PySparkException, match="unreadable purchase record"):
            decode.decode_purchases_strict(records(spark, [good, value])).count()


@pytest.mark.parametrize("mode", ["structured-streaming", "streaming"])
def test_results(spark, mode):
    if mode == "streaming":
        good, read = batch_result_value("A", 1, 2, ORIGIN, ORIGIN, 0, 0), decode.decode_batch_results
    else:
        good, read = window_result_value("A", ORIGIN, 1, 2, ORIGIN, ORIGIN, ORIGIN), decode.decode_window_results
    log = records(spark, [good, *broken(good)])
    assert [r["offset"] for r in read(log).collect()] == [0]
    runs = spark.createDataFrame([(1, mode)], "test_number long, job string")
    assert {(r["offset"], r["reason"]) for r in check_output_log(log, runs, mode, "log").collect()} == {(i, "bad_shape") for i in range(1, 11)}
