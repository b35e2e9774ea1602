"""Publish recorded logs again as live ones, at the pace at which they were recorded or faster."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clocks import epoch_ms, floor_div
from ..operators.prefix import running_max_before
from ..schemas import LOG_SCHEMA

TICK_MS = 1000
SLOT_MS = 10_000


def with_due_times(records: DataFrame, speed: float) -> DataFrame:
    """Add ``due_ms``, how long after the replay's start a record may appear.

    Its turn is the largest log time so far in its partition, so records keep
    the order of their offsets.  All runs start together.  Copies of a record are dropped.
    """
    timed = records.withColumn("recorded_ms", epoch_ms("timestamp"))
    # A partition's first record has its smallest turn, so whole records are shuffled once only.
    starts = timed.groupBy("test_number", "partition").agg(F.min_by("recorded_ms", "offset").alias("turn"))
    first = starts.groupBy("test_number").agg(F.min("turn").alias("first_turn"))
    timed = running_max_before(timed, ["test_number", "partition"], "offset", "recorded_ms", repeats=True)
    timed = timed.withColumn("turn", F.greatest("recorded_ms", "prior_max")).drop("prior_max")
    due = F.ceil((F.col("turn") - F.col("first_turn")) / F.lit(float(speed))).cast("long")
    return timed.join(first, "test_number").withColumn("due_ms", due).drop("turn")


def publish_again(records: DataFrame, log: str, work: str, speed: float = 10) -> None:
    """Let a growing log per run, ``<log>/run=<test_number>``, receive the ``records`` once each when they are due.

    Keys, values, partitions and offsets stay as recorded.  A run's log times
    all move by the same multiple of ten seconds, so its windows and batches hold the same
    records as before.  Every second one job appends what has come due in it.
    """
    spark = records.sparkSession
    due = with_due_times(records, speed).withColumn("tick", floor_div("due_ms", TICK_MS))
    due.write.partitionBy("tick").parquet(f"{work}/due")
    waiting = spark.read.parquet(f"{work}/due")
    ticks = sorted(r[0] for r in waiting.select("tick").distinct().collect())
    began = time.time()
    shift = floor_div(F.lit(int(began * 1000)) - F.col("first_turn"), SLOT_MS) * SLOT_MS
    for tick in ticks:
        time.sleep(max(0.0, began + (tick + 1) * TICK_MS / 1000 - time.time()))
        now = waiting.where(F.col("tick") == tick).withColumn("timestamp", F.timestamp_millis(F.col("recorded_ms") + shift))
        rows = now.select(*LOG_SCHEMA.fieldNames(), "recorded_ms", F.col("test_number").alias("run"))
        rows.write.mode("append").partitionBy("run").parquet(log)
