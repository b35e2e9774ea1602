"""What the window job does with each record, against a plain walk through the log; the live test's laws."""

import time
from collections import defaultdict

import pytest

from logs import ORIGIN, log_df
from streamtally.plans import inputs, streams
from streamtally.schemas import BATCH_MODE, WINDOW_MODE
from streamtally.session import new_work_dir, stream_session
from streamtally.streaming import live_replay


@pytest.fixture(scope="module")
def records(spark, odd):
    rows = defaultdict(list)
    for r in inputs.purchases(spark, odd).collect():
        rows[r["test_number"]].append(r)
    return rows


def triggers(rows, k):
    """The rows of each trigger, with the largest log time of the triggers before it."""
    size = defaultdict(int)
    for r in rows:
        size[r["partition"]] += 1
    dealt = [[r for r in rows if r["offset"] * k // size[r["partition"]] == t] for t in range(k)]
    latest = None
    for part in dealt:
        yield latest, part
        latest = max([r["log_ms"] for r in part] + ([latest] if latest is not None else []))


def window(r):
    return r["log_ms"] // 5000 * 5000


def test_both_jobs_total_a_live_log_across_restarts(spark, small):
    found = {r["job"]: r for r in streams.live_fault_test(spark, small, n=60_000, seed=2, rows_per_second=4000).collect()}
    assert found.keys() == {WINDOW_MODE, BATCH_MODE}
    for r in found.values():
        assert r["n_published"] == 60_000 == r["purchases_number"] + r["n_uncovered"]
        assert r["output_number"] == r["purchases_number"] > 0
    assert found[BATCH_MODE]["n_uncovered"] == 0 < found[WINDOW_MODE]["n_uncovered"]


def test_due_times_follow_the_largest_log_time_so_far(spark):
    rows = [(1, 0, i, "A", "v", ORIGIN + ms) for i, ms in enumerate((500, 100, 2500, 2000, 9000))] + [(1, 1, 0, "B", "v", ORIGIN)]
    due = live_replay.with_due_times(log_df(spark, rows), 10).collect()
    assert {(r["partition"], r["offset"]): r["due_ms"] for r in due} == {(0, 0): 50, (0, 1): 50, (0, 2): 250, (0, 3): 250, (0, 4): 900, (1, 0): 0}


def test_a_replay_drops_copies_and_shuffles_whole_records_once(spark):
    rows = [(1, 0, i, "A", "v", ORIGIN + 100 * i) for i in range(5)]
    log_df(spark, rows * 2).write.parquet(log := new_work_dir(spark, "copies"))
    due = live_replay.with_due_times(spark.read.parquet(log), 10)
    plan = spark._jvm.PythonSQLUtils.explainString(due._jdf.queryExecution(), "formatted")
    assert sum("value#" in x.split("\n")[0] for x in plan.split(") Exchange\nInput ")[1:]) == 1
    assert sorted((r["offset"], r["due_ms"]) for r in due.collect()) == [(i, 10 * i) for i in range(5)]


def test_streams_side_by_side_share_the_cores(spark):
    """A stream commits a state store per partition in every micro-batch, so it gets no more than it can use."""
    assert int(stream_session(spark, 4).conf.get("spark.sql.shuffle.partitions")) == -(-spark.sparkContext.defaultParallelism // 4)
