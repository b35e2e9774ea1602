"""Decode log records into flat columns.

Exact archive repeats (same run, partition and offset) are one record.  The
payload is parsed before the de-duplicating shuffle, so only narrow decoded
columns cross the network, never the raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import epoch_ms, now_ms
from ..functions.codecs import (
    batch_result_columns,
    json_text,
    parse_batch_result,
    parse_purchase,
    parse_window_result,
    utf8,
    window_result_columns,
)
from ..schemas import BATCH_RESULT_FIELDS, PURCHASE_COLUMNS, RECORD_ID, WINDOW_RESULT_FIELDS
from ..session import spread


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log record: archive repeats of a position collapse."""
    return spread(df, *RECORD_ID).dropDuplicates(RECORD_ID)


def decode_purchases(log: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Permissive decode: broken payloads give null fields and stay in.

    Columns: test_number, partition, offset, user_id, product, number,
    created_ms, key, log_ms.  ``distinct=False`` keeps archive repeats, for
    callers that de-duplicate later on a partitioning they already have.
    ``keep`` names columns of the log to carry along.
    """
    parsed = log.select(
        "test_number",
        "partition",
        "offset",
        *keep,
        parse_purchase(utf8("value")).alias("j"),
        utf8("key").alias("key"),
        epoch_ms("timestamp").alias("log_ms"),
    )
    out = parsed.select(
        "test_number",
        "partition",
        "offset",
        F.col("j.userId").alias("user_id"),
        json_text("j.product").alias("product"),
        F.col("j.number").alias("number"),
        F.col("j.timestamp").alias("created_ms"),
        "key",
        "log_ms",
        *keep,
    )
    return distinct_records(out) if distinct else out


def decode_for_ingestion(log: DataFrame) -> DataFrame:
    """Distinct decoded purchases with ``is_retry``, and ``reason`` and ``value`` of the unreadable ones.

    A record without a product or a quantity is unreadable and keeps its raw
    value.  A retry repeats the key and value of an earlier offset of its run
    and partition; readable values are compared by their SHA-256 digest, so
    only unreadable ones are shuffled.
    """
    reason = (
        F.when(F.col("product").isNull() & F.col("number").isNull(), "unreadable")
        .when(F.col("product").isNull(), "no_product")
        .when(F.col("number").isNull(), "no_number")
    )
    bad = F.col("reason").isNotNull()
    rows = decode_purchases(log, distinct=False, keep=("value",)).withColumn("reason", reason)
    # Unreadable records are told apart by offset, so that many equal ones don't meet in one task.
    same = F.when(bad, F.col("offset").cast("string").cast("binary")).otherwise(F.unhex(F.sha2("value", 256)))
    rows = rows.withColumns({"_same": same, "value": F.when(bad, utf8("value"))})
    near = ["test_number", "partition", "_same"]
    records = rows.repartition(*near).dropDuplicates([*near, "offset"])
    copies = Window.partitionBy(*near, "key").orderBy("offset")
    return records.withColumn("is_retry", F.row_number().over(copies) > 1).drop("_same")


def decode_purchases_strict(log: DataFrame) -> DataFrame:
    """Decode as batch mode does: a record without a readable quantity fails the job.

    A null, empty or non-object value, or a missing, null or non-integer
    ``number``, all leave ``number`` null after decoding, so that is the
    test.  The error names the record's run, partition and offset.
    """
    rows = decode_purchases(log, distinct=False)
    message = F.concat(
        F.lit("unreadable purchase record: test_number="),
        F.col("test_number").cast("string"),
        F.lit(" partition="),
        F.col("partition").cast("string"),
        F.lit(" offset="),
        F.col("offset").cast("string"),
    )
    # The check is a filter, so no column pruning can drop it (a count still
    # fails), and it sits above the de-duplicating aggregate on an aggregated
    # column, so Catalyst cannot push it below a join the caller applied to
    # the log and make it see records the caller excluded.
    records = distinct_records(rows)
    check = F.when(F.col("number").isNull(), F.raise_error(message)).otherwise(F.lit(True))
    return records.where(check).select(*PURCHASE_COLUMNS)


def keyed_records(log: DataFrame) -> DataFrame:
    """Batch mode's source view: key and value as text, nothing parsed."""
    return distinct_records(
        log.select(
            "test_number",
            utf8("key").alias("key"),
            utf8("value").alias("value"),
            "partition",
            "offset",
            epoch_ms("timestamp").alias("log_ms"),
        )
    )


def stamp_ingestion(log: DataFrame, clock_ms=None) -> DataFrame:
    """Value as text, log time, and an ingestion time from ``clock_ms``.

    ``clock_ms`` is an epoch-ms number or column; by default the query's own
    clock, which is one value per query run (per micro-batch in a stream).
    """
    clock = now_ms() if clock_ms is None else (clock_ms if not isinstance(clock_ms, int) else F.lit(clock_ms))
    return distinct_records(
        log.select(
            "test_number",
            "partition",
            "offset",
            utf8("value").alias("message"),
            epoch_ms("timestamp").alias("log_ms"),
            clock.cast("long").alias("ingest_ms"),
        )
    )


def seed_batch_totals(purchases: DataFrame) -> DataFrame:
    """Each readable purchase as a one-record total keyed by its record key."""
    return purchases.where(F.col("number").isNotNull()).select(
        "test_number",
        "partition",
        "offset",
        "key",
        F.lit(1).cast("long").alias("total_count"),
        F.col("number").cast("long").alias("total_number"),
        F.col("log_ms").alias("min_log_ms"),
        F.col("log_ms").alias("max_log_ms"),
        F.col("offset").alias("min_offset"),
        F.col("offset").alias("max_offset"),
    )


_WINDOW_REQUIRED = ["window_start", "window_end", "total_count", "min_log_ms", "min_ingest_ms", "end_ms"]
_BATCH_REQUIRED = [
    "total_count",
    "total_number",
    "min_log_ms",
    "max_log_ms",
    "min_ingest_ms",
    "max_ingest_ms",
    "min_offset",
    "max_offset",
    "end_ms",
]


def parse_window_results(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every output record with its parsed window-result columns (may be null)."""
    parsed = log.select(
        "test_number",
        "partition",
        "offset",
        *keep,
        parse_window_result(utf8("value")).alias("j"),
        epoch_ms("timestamp").alias("out_ms"),
    )
    return parsed.select("test_number", "partition", "offset", *keep, *window_result_columns(F.col("j")), "out_ms")


def window_shape_ok() -> F.Column:
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in _WINDOW_REQUIRED))


def decode_window_results(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Window-mode output records -> result rows, times in epoch ms.

    Records lacking any of the count, window bounds or clocks are left out.
    """
    out = parse_window_results(log).where(window_shape_ok())
    out = out.select("test_number", "partition", "offset", *[c for c in WINDOW_RESULT_FIELDS if c != "test_number"])
    return distinct_records(out) if distinct else out


def parse_batch_results(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every output record with its parsed batch-result columns (may be null)."""
    parsed = log.select(
        "test_number",
        "partition",
        "offset",
        *keep,
        parse_batch_result(utf8("value")).alias("j"),
        epoch_ms("timestamp").alias("out_ms"),
    )
    return parsed.select("test_number", "partition", "offset", *keep, *batch_result_columns(F.col("j")), "out_ms")


def batch_shape_ok() -> F.Column:
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in _BATCH_REQUIRED))


def decode_batch_results(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Batch-mode output records -> result rows; field order in the JSON is free."""
    out = parse_batch_results(log).where(batch_shape_ok())
    out = out.select("test_number", "partition", "offset", *[c for c in BATCH_RESULT_FIELDS if c != "test_number"])
    return distinct_records(out) if distinct else out
