"""Watch the output logs live: pass each result on once, and raise an alert for each that is overdue.

Both jobs keep state per result, which is cleared in time, so what they remember
depends on a delay and not on how long a run lasts.  The streams of
``results_feed`` must come from a ``stateful_session``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.decode import decode_batch_results, decode_purchases, decode_window_results
from ..schemas import BATCH_MODE, PURCHASE_COLUMNS, WINDOW_MODE

WINDOW_MS = 5000
_RESULT = ["mode", "test_number", "product", "range_start", "range_end", "total_count", "total_number", "min_log_ms", "min_ingest_ms", "end_ms"]
FEED = (
    "mode string, test_number long, product string, range_start long, range_end long, total_count long, "
    "total_number long, min_log_ms long, min_ingest_ms long, end_ms long, out_ms long"
)
ALERTS = "test_number long, product string, window_start long, window_end long, total_count long, total_number long"
_FEED = Row(*(c.split()[0] for c in FEED.split(", ")))


class _PassOnce(StatefulProcessor):
    """Passes a result on unless it did so at most ``delay_ms`` earlier."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.passed = handle.getValueState("passed", "out_ms long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = last = self.passed.get()[0] if self.passed.exists() else None
        for out_ms in sorted(row.out_ms for row in rows):
            if last is None or out_ms - last > self.delay_ms:
                last = out_ms
                yield _FEED(*key[: len(_RESULT)], out_ms)
        if last != before:
            self.passed.update((last,))
            self.handle.registerTimer(last + self.delay_ms + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.passed.exists() and self.passed.get()[0] + self.delay_ms < expiredTimerInfo.getExpiryTimeInMs():
            self.passed.clear()
        return iter(())

    def close(self) -> None:
        pass


def results_feed(window_log: DataFrame, batch_log: DataFrame, delay_ms: int = 120_000) -> DataFrame:
    """The results of both output logs, without those passed on at most ``delay_ms`` earlier, by output time.

    Results are the same if they agree in all fields but the output time.
    """
    logs = [log.withWatermark("timestamp", "0 seconds") for log in (window_log, batch_log)]
    windows = decode_window_results(logs[0], distinct=False).select(
        F.lit(WINDOW_MODE).alias("mode"), "*", F.col("window_start").alias("range_start"), F.col("window_end").alias("range_end")
    )
    batches = decode_batch_results(logs[1], distinct=False).select(
        F.lit(BATCH_MODE).alias("mode"), "*", F.col("min_offset").alias("range_start"), F.col("max_offset").alias("range_end")
    )
    rest = ["max_log_ms", "max_ingest_ms"]
    none = [F.lit(None).cast("long").alias(c) for c in rest]
    both = windows.select(*_RESULT, *none, "out_ms").unionByName(batches.select(*_RESULT, *rest, "out_ms"))
    return both.groupBy(*_RESULT, *rest).transformWithState(_PassOnce(delay_ms), FEED, "Append", "EventTime")


def uncovered_purchases(
    purchase_log: DataFrame, window_log: DataFrame, purchase_delay: str = "2 seconds", result_delay: str = "60 seconds"
) -> DataFrame:
    """The purchases of closed windows that no window result covers, as an outer join of both logs.

    A purchase waits until both watermarks have passed its window; the delays
    say how late purchases, and the results of a window, may arrive.  This join
    needs no ``stateful_session``.
    """
    # The window's own time is the results' event time, so that both sides close the same windows.
    purchases = decode_purchases(purchase_log.withWatermark("timestamp", purchase_delay), distinct=False, keep=("timestamp",))
    results = decode_window_results(window_log, distinct=False).withColumn("starts", F.timestamp_millis("window_start"))
    results = results.withWatermark("starts", result_delay)
    span = f"{WINDOW_MS} milliseconds"
    sides = []
    for rows, time in ((purchases, "timestamp"), (results, "starts")):
        keys = F.col("product").isNull().alias("no_product"), F.coalesce("product", F.lit("")).alias("name")
        kept = [*PURCHASE_COLUMNS[1:]] if time == "timestamp" else [F.lit(True).alias("covered")]
        sides.append(rows.select("test_number", *keys, F.window(time, span).alias("window"), *kept))
    joined = sides[0].join(sides[1], ["test_number", "no_product", "name", "window"], "left")
    return joined.where("covered IS NULL").select(*PURCHASE_COLUMNS)


def overdue_results(purchase_log: DataFrame, window_log: DataFrame, deadline_ms: int = 30_000) -> DataFrame:
    """An alert for each product and window of one run without a result ``deadline_ms`` after the window's end.

    The clock is the largest time of any record in either log, so the session's
    watermark policy must be ``max``.  Alerts carry the window's totals so far,
    late records included.
    """
    # A window closes once the clock is past its deadline.
    delay = f"{deadline_ms + 1} milliseconds"
    purchases = decode_purchases(purchase_log.withWatermark("timestamp", delay), distinct=False, keep=("timestamp",))
    none = F.lit(None).cast("long")
    expected = purchases.select("timestamp", "test_number", "product", "number", none.alias("window_start"), none.alias("out_ms"))
    results = decode_window_results(window_log, distinct=False).withColumn("out", F.timestamp_millis("out_ms")).withWatermark("out", delay)
    found = results.select(
        F.timestamp_millis("window_start").alias("timestamp"), "test_number", "product", F.lit(None).cast("int").alias("number"), "window_start", "out_ms"
    )
    # Only a result of exactly this window counts, and one in time is enough.
    window = F.window("timestamp", f"{WINDOW_MS} milliseconds")
    totals = (
        expected.unionByName(found)
        .groupBy("test_number", "product", window.alias("window"))
        .agg(
            F.count("number").alias("total_count"),
            F.sum("number").cast("long").alias("total_number"),
            F.count_if(F.col("out_ms").isNull()).alias("n_purchases"),
            F.min(F.when(F.pmod("window_start", F.lit(WINDOW_MS)) == 0, F.col("out_ms"))).alias("first_out_ms"),
        )
    )
    end = F.unix_millis("window.end")
    overdue = totals.where((F.col("n_purchases") > 0) & (F.col("first_out_ms").isNull() | (F.col("first_out_ms") > end + deadline_ms)))
    return overdue.select("test_number", "product", F.unix_millis("window.start").alias("window_start"), end.alias("window_end"), "total_count", "total_number")
