"""Data-quality checks on the logs: dirt the audit must account for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clocks import floor_to
from ..functions.codecs import json_text, parse_purchase, utf8
from ..schemas import BATCH_MODE, RECORD_ID, WINDOW_MODE
from . import prefix
from .decode import (
    batch_shape_ok,
    distinct_records,
    parse_batch_results,
    parse_window_results,
    window_shape_ok,
)

WATERMARK_MS = 2000
WINDOW_MS = 5000


def archive_duplicates(log: DataFrame, source: str) -> DataFrame:
    """Record positions the archive holds more than once."""
    return (
        log.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(source).alias("source"), *RECORD_ID, "n_rows")
    )


def producer_duplicates(log: DataFrame) -> DataFrame:
    """Groups of records of one partition equal in key, value bytes and log time.

    Values are compared by length and SHA-256 digest, so no payload is
    shuffled.  Copies and archive repeats share their log time, so one
    shuffle on it serves both steps.
    """
    rows = log.where(F.length("value") > 0).select(
        *RECORD_ID, "key", "timestamp", F.length("value").alias("size"), F.unhex(F.sha2("value", 256)).alias("digest")
    )
    near = ["test_number", "partition", "timestamp"]
    records = rows.repartition(*near).dropDuplicates([*near, "offset"])
    return (
        records.groupBy(*near, "key", "size", "digest")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select(
            "test_number",
            "partition",
            "first_offset",
            "n_copies",
            utf8("key").alias("key"),
            F.unix_millis("timestamp").alias("log_ms"),
        )
    )


def _with_prior_max(rows: DataFrame) -> DataFrame:
    """Distinct records with ``prior_max``, the largest log time before them in their partition."""
    return prefix.running_max_before(rows, ["test_number", "partition"], "offset", "log_ms", out="prior_max", repeats=True)


def late_purchases(rows: DataFrame, delay_ms: int = WATERMARK_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Records behind the log time already seen in their partition by more than the watermark.

    ``rows``: test_number, partition, offset and log_ms, archive repeats allowed.
    """
    wm = F.col("prior_max") - F.lit(delay_ms)
    window_end = floor_to("log_ms", window_ms) + F.lit(window_ms)
    return _with_prior_max(rows).where(F.col("prior_max").isNotNull() & (window_end <= wm)).select(
        "test_number",
        "partition",
        "offset",
        "log_ms",
        wm.alias("watermark_ms"),
        (F.col("prior_max") - F.col("log_ms")).alias("lateness_ms"),
    )


def watermark_choice(purchases: DataFrame, delays_ms: list[int], window_ms: int = WINDOW_MS) -> DataFrame:
    """Per run and candidate watermark delay, how many records and window totals would lose input.

    ``purchases`` may hold archive repeats.  All delays are counted in one
    pass: first per product and window, then per run.
    """
    overdue = F.col("prior_max") - floor_to("log_ms", window_ms) - F.lit(window_ms)
    seen = _with_prior_max(purchases.select(*RECORD_ID, "product", "log_ms"))
    per_total = seen.groupBy("test_number", "product", floor_to("log_ms", window_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(overdue >= d).alias(f"dropped_{d}") for d in delays_ms]
    )
    per_run = per_total.groupBy("test_number").agg(
        F.sum("n").alias("n_records"),
        *[F.sum(f"dropped_{d}").alias(f"dropped_{d}") for d in delays_ms],
        *[F.count_if(F.col(f"dropped_{d}") > 0).alias(f"hit_{d}") for d in delays_ms],
    )
    lines = [
        F.struct(F.lit(d).cast("long").alias("delay_ms"), F.col(f"dropped_{d}").alias("n_dropped"), F.col(f"hit_{d}").alias("n_totals_hit"))
        for d in delays_ms
    ]
    return per_run.select("test_number", "n_records", F.inline(F.array(*lines))).select(
        "test_number", "delay_ms", "n_records", "n_dropped", (F.col("n_dropped") / F.col("n_records")).alias("dropped_share"), "n_totals_hit"
    )


def key_payload_mismatch(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases whose record key is null or differs from the payload product."""
    names = products.select(F.col("product").alias("_name")).distinct()
    rows = purchases.where(
        F.col("product").isNotNull() & (F.col("key").isNull() | (F.col("key") != F.col("product")))
    )
    key_known = names.select(F.col("_name").alias("key"), F.lit(True).alias("key_known"))
    product_known = names.select(F.col("_name").alias("product"), F.lit(True).alias("product_known"))
    return (
        rows.join(key_known, "key", "left")
        .join(product_known, "product", "left")
        .select(
            "test_number",
            "partition",
            "offset",
            "key",
            "product",
            F.coalesce("key_known", F.lit(False)).alias("key_known"),
            F.coalesce("product_known", F.lit(False)).alias("product_known"),
        )
    )


def orphan_purchases(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases naming a user or product missing from the dimension lists."""
    users = shoppers.select(F.col("user_id").cast("long").alias("_uid")).distinct().withColumn("_u", F.lit(True))
    names = products.select(F.col("product").alias("_name")).distinct().withColumn("_p", F.lit(True))
    j = purchases.join(users, F.col("user_id").cast("long") == F.col("_uid"), "left").join(
        names, F.col("product") == F.col("_name"), "left"
    )
    bad_user = F.col("user_id").isNotNull() & F.col("_u").isNull()
    bad_product = F.col("product").isNotNull() & F.col("_p").isNull()
    reason = (
        F.when(bad_user & bad_product, "unknown_both")
        .when(bad_user, "unknown_user")
        .when(bad_product, "unknown_product")
    )
    return j.where(bad_user | bad_product).select(
        "test_number", "partition", "offset", "user_id", "product", reason.alias("reason")
    )


def partition_spread(records: DataFrame) -> DataFrame:
    """Per run and record key: how its records spread over log partitions."""
    per_part = records.groupBy("test_number", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_part.groupBy("test_number", "key")
        .agg(
            F.sum("n").cast("long").alias("n_records"),
            F.count(F.lit(1)).alias("n_partitions"),
            F.max(F.struct(F.col("n"), (-F.col("partition")).alias("neg"))).alias("_main"),
        )
        .select(
            "test_number",
            "key",
            "n_records",
            "n_partitions",
            (-F.col("_main.neg")).cast("int").alias("main_partition"),
            (F.col("n_records") - F.col("_main.n")).alias("off_main"),
        )
    )


def rate_cap_violations(rates: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds holding more records than the run's rate cap."""
    return (
        rates.join(runs.select("test_number", F.col("rows_per_second").alias("cap")), "test_number", "inner")
        .where(F.col("n") > F.col("cap"))
        .select("test_number", "second", "n", "cap", (F.col("n") - F.col("cap")).alias("excess"))
    )


def decode_errors(log: DataFrame) -> DataFrame:
    """Per run, unreadable or incomplete payloads by the first thing wrong with them."""
    # The reason is found before repeats are dropped, so no payload is shuffled.
    checked = log.select(*RECORD_ID, utf8("value").alias("v"), parse_purchase(utf8("value")).alias("j"))
    no_object = F.col("j").isNull().alias("no_object")
    checked = checked.select(*RECORD_ID, "v", no_object, "j.userId", json_text("j.product").alias("product"), "j.number")
    reason = (
        F.when(F.col("v").isNull(), "null_value")
        .when(F.length("v") == 0, "empty")
        .when(F.col("no_object"), "not_json")
        .when(F.col("product").isNull(), "no_product")
        .when(F.col("number").isNull(), "no_number")
        .when(F.col("userId").isNull(), "no_user")
    )
    # A filter on the reason itself would move below the parser and parse each payload once per use.
    bad = checked.select(*RECORD_ID, F.explode(F.array(reason)).alias("reason")).where(F.col("reason").isNotNull())
    return distinct_records(bad).groupBy("test_number", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def check_output_log(log: DataFrame, runs: DataFrame, mode: str, source: str) -> DataFrame:
    """Records of one output log that are not results of their run's mode, with the first reason.

    Reasons, in order: ``unknown_run`` (no runs row), ``wrong_mode`` (the run's
    job is not ``mode``), ``bad_shape`` (the value is not a result of ``mode``).
    """
    if mode == WINDOW_MODE:
        parsed, ok = parse_window_results(log, keep=("value",)), window_shape_ok()
    elif mode == BATCH_MODE:
        parsed, ok = parse_batch_results(log, keep=("value",)), batch_shape_ok()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    run_jobs = runs.select("test_number", F.col("job").alias("_job"), F.lit(True).alias("_known"))
    shaped = distinct_records(parsed.select(*RECORD_ID, utf8("value").alias("value"), ok.alias("_ok")))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_run")
        .when(F.col("_job") != F.lit(mode), "wrong_mode")
        .when(~F.col("_ok"), "bad_shape")
    )
    return (
        shaped.join(run_jobs, "test_number", "left")
        .select(F.lit(source).alias("source"), *RECORD_ID, reason.alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )


def output_shape_check(window_log: DataFrame, batch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Output records of both logs that are not results of their run's mode."""
    return check_output_log(window_log, runs, WINDOW_MODE, "window_output_log").unionByName(
        check_output_log(batch_log, runs, BATCH_MODE, "batch_output_log")
    )
