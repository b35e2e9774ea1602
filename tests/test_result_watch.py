"""The results feed, overdue alerts and backfilled totals, against plain walks through the tables."""

from collections import defaultdict

import pytest

from compare import same_rows
from streamtally.operators import decode
from streamtally.plans import audit, inputs, streams, totals
from streamtally.schemas import BATCH_MODE, WINDOW_MODE


def decoded(spark, folder):
    """Each result with its mode and all its fields but the output time, and its output times."""
    seen = defaultdict(list)
    for mode, rows in ((WINDOW_MODE, inputs.window_results(spark, folder)), (BATCH_MODE, inputs.batch_results(spark, folder))):
        for r in rows.drop("partition", "offset").collect():
            fields = r.asDict()
            out_ms = fields.pop("out_ms")
            seen[mode, tuple(fields.items())].append(out_ms)
    return seen


@pytest.mark.parametrize("delay", [0, 120_000])
def test_feed_passes_each_result_once(spark, odd, delay):
    want = defaultdict(int)
    for (mode, fields), times in decoded(spark, odd).items():
        last = None
        for out_ms in sorted(times):
            if last is None or out_ms - last > delay:
                last = out_ms
                want[mode, dict(fields)["test_number"], dict(fields)["product"], dict(fields)["end_ms"], out_ms] += 1
    got = defaultdict(int)
    for r in streams.results_feed(spark, odd, delay).collect():
        got[r["mode"], r["test_number"], r["product"], r["end_ms"], r["out_ms"]] += 1
    assert got == want and len(want) > 100


@pytest.mark.parametrize("deadline", [0, 30_000])
def test_alerts_name_every_overdue_window(spark, odd, deadline):
    runs = {r["test_number"] for r in inputs.runs(spark, odd).where(f"job = '{WINDOW_MODE}'").collect()}
    clock, times = defaultdict(int), defaultdict(list)
    for r in inputs.purchases(spark, odd).collect():
        clock[r["test_number"]] = max(clock[r["test_number"]], r["log_ms"])
    for r in inputs.window_results(spark, odd).collect():
        clock[r["test_number"]] = max(clock[r["test_number"]], r["out_ms"])
        times[r["test_number"], r["product"], r["window_start"]].append(r["out_ms"])
    want = set()
    for r in totals.window_totals(spark, odd).where("test_number IS NOT NULL").collect():
        due = r["window_end"] + deadline
        on_time = any(t <= due for t in times[r["test_number"], r["product"], r["window_start"]])
        if r["test_number"] in runs and not on_time and clock[r["test_number"]] > due:
            want.add((r["test_number"], r["product"], r["window_start"], r["window_end"], r["total_count"], r["total_number"]))
    got = [tuple(r) for r in streams.overdue_results(spark, odd, deadline).collect()]
    assert set(got) == want and len(got) == len(want) > 0


@pytest.mark.parametrize("watch", [streams.overdue_results, streams.live_uncovered_purchases])
def test_watching_keeps_no_more_state_stores_than_cores(spark, odd, watch, tmp_path, monkeypatch):
    """However many shuffle partitions the session has: every store costs time and a report in each micro-batch."""
    monkeypatch.setattr(streams, "new_work_dir", lambda *_: str(tmp_path))
    watch(spark, odd)
    stores = [len([d for d in run.glob("state/0/*") if d.name.isdigit()]) for run in (tmp_path / "checkpoint").iterdir()]
    assert stores and 0 < max(stores) <= spark.sparkContext.defaultParallelism


def test_backfill_covers_what_no_result_did(spark, odd, tmp_path):
    runs = inputs.runs_of_mode(spark, odd, BATCH_MODE).select("test_number")
    ranges = defaultdict(list)
    for r in inputs.batch_results(spark, odd).collect():
        ranges[r["test_number"], r["product"]].append((r["min_offset"], r["max_offset"]))
    seeds = decode.seed_batch_totals(inputs.purchases(spark, odd, runs=runs)).orderBy("offset").collect()
    want, open_ = {}, {}
    for r in seeds:
        group = (r["test_number"], r["partition"], r["key"])
        if any(lo <= r["offset"] <= hi for lo, hi in ranges[r["test_number"], r["key"]]):
            open_.pop(group, None)
            continue
        at = open_.setdefault(group, (*group, r["offset"]))
        _, n, number, low, high = want.get(at, (0, 0, 0, r["min_log_ms"], r["min_log_ms"]))
        want[at] = (r["offset"], n + 1, number + r["total_number"], min(low, r["min_log_ms"]), max(high, r["min_log_ms"]))
    first = audit.backfill_batch_log(spark, odd, str(tmp_path))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in first.collect()} == want and len(want) > 0
    again = audit.backfill_batch_log(spark, odd, str(tmp_path))
    assert same_rows(again, first) and again.count() == len(want)


def test_live_uncovered_purchases_equal_the_batch_join(spark, odd):
    """Of windows that both watermarks have passed, on a log with lost results."""
    found = streams.live_uncovered_purchases(spark, odd)
    latest = {r[0]: r[1] for r in inputs.purchases(spark, odd).groupBy("test_number").agg({"log_ms": "max"}).collect()}
    started = {r[0]: r[1] for r in inputs.window_results(spark, odd).groupBy("test_number").agg({"window_start": "max"}).collect()}
    runs = {r["test_number"] for r in inputs.runs(spark, odd).where(f"job = '{WINDOW_MODE}'").collect()}
    closed = {run: min(latest[run] - 2000, started[run] - 60_000) for run in runs & latest.keys() & started.keys()}
    want = [r for r in audit.uncovered_by_time(spark, odd).select(*found.columns).collect() if r["log_ms"] // 5000 * 5000 + 5000 <= closed.get(r["test_number"], 0)]
    assert sorted(map(str, found.collect())) == sorted(map(str, want)) and want
