"""Totals per window, per micro-batch, per run; result de-duplication.

All aggregates here are algebraic (count, sum, min, max), so Spark combines
them map-side before the shuffle and a hot product costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import floor_div, floor_to, second_timestamp
from ..schemas import BATCH_RESULT_FIELDS, RECORD_ID, WINDOW_RESULT_FIELDS
from ..session import spread

WINDOW_MS = 5000
BATCH_MS = 10000


def window_totals(purchases: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int | None = None) -> DataFrame:
    """Per run, product and epoch-aligned window: purchases and units.

    ``total_count`` counts records with a quantity; ``total_number`` sums
    them (null when none).  Null products form their own group.  With
    ``slide_ms`` below ``size_ms`` windows start at every multiple of it and
    overlap, and a record counts in each window that holds it.
    """
    slide = slide_ms or size_ms
    newest = floor_to("log_ms", slide)
    if slide == size_ms:
        rows = purchases.withColumn("window_start", newest)
    else:
        oldest = floor_to(F.col("log_ms") - size_ms, slide) + slide
        starts = F.when(oldest <= newest, F.sequence(oldest, newest, F.lit(slide).cast("long")))
        rows = purchases.withColumn("window_start", F.explode(starts))
    return (
        rows.groupBy("test_number", "product", "window_start")
        .agg(
            F.count("number").alias("total_count"),
            F.sum("number").cast("long").alias("total_number"),
            F.min("log_ms").alias("min_log_ms"),
        )
        .select(
            "test_number",
            "product",
            "window_start",
            (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
            "total_count",
            "total_number",
            "min_log_ms",
        )
    )


def batch_totals(seeds: DataFrame, batch_ms: int = BATCH_MS, by_partition: bool = False) -> DataFrame:
    """Merge one-record totals per run, log-time batch and record key.

    ``by_partition`` keeps the log partition in the group, so offset ranges
    stay meaningful when a key spans partitions.
    """
    keys = ["test_number", "batch_id"] + (["partition"] if by_partition else []) + ["key"]
    return (
        seeds.withColumn("batch_id", floor_div("min_log_ms", batch_ms))
        .groupBy(*keys)
        .agg(
            F.sum("total_count").cast("long").alias("total_count"),
            F.sum("total_number").cast("long").alias("total_number"),
            F.min("min_log_ms").alias("min_log_ms"),
            F.max("max_log_ms").alias("max_log_ms"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
        )
    )


def distinct_results(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Collapse results equal in every field; ``copies`` counts the records."""
    return decoded.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))


def distinct_window_results(decoded: DataFrame) -> DataFrame:
    return distinct_results(decoded, WINDOW_RESULT_FIELDS)


def distinct_batch_results(decoded: DataFrame) -> DataFrame:
    return distinct_results(decoded, BATCH_RESULT_FIELDS)


def input_count(raw_purchases: DataFrame) -> DataFrame:
    """Per run: distinct records, raw rows, and records with no readable payload.

    ``raw_purchases`` is the decoded log *with* archive repeats.
    """
    unreadable = (F.col("product").isNull() & F.col("number").isNull()).cast("int").alias("unreadable")
    per_record = spread(raw_purchases.select(*RECORD_ID, unreadable), *RECORD_ID).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("unreadable").alias("unreadable"),
    )
    return per_record.groupBy("test_number").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("unreadable").cast("long").alias("n_unreadable"),
    )


def input_rate(records: DataFrame) -> DataFrame:
    """Records per run and log-time second (seconds without records have no row)."""
    return (
        records.groupBy("test_number", second_timestamp("log_ms").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_products(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Per run, the ``k`` products with most units; ties by name (binary order).

    The ranking window runs over per-product totals, one small row per
    (run, product), never over purchases.
    """
    units = (
        purchases.where(F.col("product").isNotNull() & F.col("number").isNotNull())
        .groupBy("test_number", "product")
        .agg(F.sum("number").cast("long").alias("units"))
    )
    w = Window.partitionBy("test_number").orderBy(F.col("units").desc(), F.col("product").asc())
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("test_number", "rank", "product", "units")
    )


def distinct_shoppers_approx(purchases: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per run and product: exact record count and a sketch estimate of distinct users.

    HLL sketches keep small sets exactly and are mergeable, so per-run
    sketches could also be rolled up later without rescanning purchases.
    """
    return (
        purchases.where(F.col("product").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("test_number", "product")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
        )
    )
