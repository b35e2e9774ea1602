"""Physical plans stay on the JVM, avoid pairwise joins, prune the scan; results ignore partitioning."""

import re
from collections import Counter

import pytest

from streamtally.plans import audit, checks, totals

JOBS = {
    "window_totals": totals.window_totals,
    "batch_totals": totals.batch_totals,
    "recount_by_time": audit.recount_by_time,
    "recount_by_offset": audit.recount_by_offset,
    "uncovered_by_time": audit.uncovered_by_time,
    "late_purchases": checks.late_purchases,
    "producer_duplicates": checks.producer_duplicates,
    "limit_per_second": checks.limit_per_second,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_pairwise_operators(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned


def test_totals_scan_reads_only_needed_columns(spark, small):
    plan = _plan(totals.window_totals(spark, small))
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(schemas) == 1
    cols = {c.split("#")[0] for c in schemas[0].split(",")}
    assert cols == {"test_number", "value", "partition", "offset", "timestamp"}


def test_recount_parses_the_input_once(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(audit.recount_by_time(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    purchase_scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*purchase_log", plan)]
    assert sum("value" in s for s in purchase_scans) == 1


@pytest.mark.parametrize("name", ["window_totals", "recount_by_offset", "late_purchases", "limit_per_second"])
def test_results_do_not_depend_on_partition_count(spark, small, name):
    def rows():
        return Counter(tuple(r) for r in JOBS[name](spark, small).collect())

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


@pytest.mark.parametrize("name", ["producer_duplicates", "decode_errors", "late_purchases", "window_totals"])
def test_no_payload_is_shuffled(spark, small, name):
    job = {**JOBS, "decode_errors": checks.decode_errors}[name]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(job(spark, small)._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanged = re.findall(r"\) Exchange\nInput [^\n]*", plan)
    assert exchanged and not any(re.search(r"\bvalue#", x) for x in exchanged)


def test_decode_errors_filters_parsed_payloads(spark, small):
    """A filter that holds the parser itself parses each payload again for every field."""
    plan = checks.decode_errors(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not any("from_json" in line for line in plan.splitlines() if re.match(r"[\s:+-]*Filter", line))


def test_late_purchases_keep_their_partitions_apart(spark, small):
    """Narrow rows compress so well that partitions merged by size would fill a task's memory."""
    assert re.search(r"hashpartitioning\([^\n]*_blk[^\n]*REPARTITION_BY_NUM", _plan(JOBS["late_purchases"](spark, small)))
