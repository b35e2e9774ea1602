"""Both stream jobs on a live log, each stopped and restarted while purchases still arrive."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BATCH_MODE, WINDOW_MODE
from ..sources.replay import log_stream
from ..sources.sinks import OUTPUT_LOG_SCHEMA, make_folder, read_output_log
from .batch_job import start_batch_job
from .purchase_stream import publish_purchases
from .window_job import start_window_job


def run_live_test(stream: DataFrame, n: int, work: str, poll_s: float = 0.5) -> None:
    """Publish the ``n`` purchases of a paced stream while both jobs total them.

    ``work`` gets the input log (``log``) and one output log per job, named by its
    mode.  Both jobs read the log from its start.  Each is stopped once, after
    its first micro-batch with purchases, and goes on from its checkpoint.  It
    ends when both jobs have taken in everything and written all they can.
    """
    spark, log = stream.sparkSession, f"{work}/log"
    make_folder(spark, log)
    records = lambda: log_stream(spark, log, schema=OUTPUT_LOG_SCHEMA)
    begin: dict[str, Callable[[], StreamingQuery]] = {
        WINDOW_MODE: lambda: start_window_job(records(), f"{work}/{WINDOW_MODE}", f"{work}/checkpoint-{WINDOW_MODE}"),
        BATCH_MODE: lambda: start_batch_job(records(), f"{work}/{BATCH_MODE}", f"{work}/checkpoint-{BATCH_MODE}"),
    }
    publisher = publish_purchases(stream, log, f"{work}/checkpoint-log")
    jobs = {mode: start() for mode, start in begin.items()}
    waiting = set(jobs)
    try:
        while read_output_log(spark, log).count() < n or waiting:
            for query in (publisher, *jobs.values()):
                if query.exception():
                    raise query.exception()
            for mode in [m for m in waiting if any(p["numInputRows"] for p in jobs[m].recentProgress)]:
                jobs[mode].stop()
                jobs[mode] = begin[mode]()
                waiting.remove(mode)
            time.sleep(poll_s)
        publisher.stop()
        for query in jobs.values():
            query.processAllAvailable()
    finally:
        for query in (publisher, *jobs.values()):
            query.stop()

