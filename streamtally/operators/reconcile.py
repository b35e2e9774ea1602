"""Recount results from the input log and validate what the jobs reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clocks import second_timestamp
from ..schemas import BATCH_RESULT_FIELDS, BATCH_RESULT_ORDER, WINDOW_RESULT_FIELDS, WINDOW_RESULT_ORDER
from . import intervals, prefix

# Bucket widths for the interval join: one window per bucket in window mode;
# in batch mode a bucket of offsets about as wide as a typical batch range.
TIME_BUCKET_MS = 5000
OFFSET_BUCKET = 4096


def window_segments(purchases: DataFrame, results: DataFrame, width: int = TIME_BUCKET_MS) -> DataFrame:
    """Winning segments of window results over log time, [window_start, window_end)."""
    return intervals.segments_for(
        results, purchases, "log_ms", F.col("window_start"), F.col("window_end"), WINDOW_RESULT_ORDER, width
    )


def batch_segments(purchases: DataFrame, results: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Winning segments of batch results over offsets, [min_offset, max_offset] closed."""
    return intervals.segments_for(
        results, purchases, "offset", F.col("min_offset"), F.col("max_offset") + 1, BATCH_RESULT_ORDER, width
    )


def recount_by_time(purchases: DataFrame, results: DataFrame, width: int = TIME_BUCKET_MS) -> DataFrame:
    """Distinct window results with ``recount`` and credited ``units``.

    ``purchases`` may hold archive repeats (decode with ``distinct=False``);
    every purchase, late or unreadable, credits at most one result.
    """
    segs = window_segments(purchases, results, width)
    credited = intervals.credit(purchases, segs, "log_ms", width)
    return intervals.recount(results, credited, WINDOW_RESULT_FIELDS)


def recount_by_offset(purchases: DataFrame, results: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Distinct batch results with ``recount`` by closed offset range (partition not compared)."""
    segs = batch_segments(purchases, results, width)
    credited = intervals.credit(purchases, segs, "offset", width)
    return intervals.recount(results, credited, BATCH_RESULT_FIELDS)


def with_home(purchases: DataFrame) -> DataFrame:
    """Mark with ``at_home`` the purchases in a log partition that also holds records keyed by their product.

    Offsets count per partition, so a batch result's range says nothing about
    partitions that its product doesn't use.
    """
    homes = purchases.select("test_number", "partition", F.col("key").alias("product")).distinct()
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("test_number", "partition", "product")]
    joined = purchases.alias("p").join(homes.alias("h"), same, "left")
    return joined.select("p.*", F.col("h.partition").isNotNull().alias("at_home"))


def uncovered_by_time(purchases: DataFrame, results: DataFrame, width: int = TIME_BUCKET_MS) -> DataFrame:
    """Purchases no window result covers."""
    return intervals.uncovered(purchases, window_segments(purchases, results, width), "log_ms", width)


def uncovered_by_offset(purchases: DataFrame, results: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Purchases no batch result covers."""
    return intervals.uncovered(purchases, batch_segments(purchases, results, width), "offset", width)


def uncovered_stretches(seeds: DataFrame, results: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """One-record totals that no batch result covers, merged where they follow one another.

    ``seeds`` are distinct ``seed_batch_totals`` rows.  In offset order, only a
    covered record of the same run, partition and key ends a stretch.
    """
    points = seeds.withColumn("product", F.col("key"))
    marked = intervals.with_cover(points, batch_segments(points, results, width), "offset", width)
    # Records before the same number of covered ones lie in one stretch; null keys are a group of their own.
    group = ["test_number", "partition", "_has_key", "_key"]
    marked = marked.withColumns({"_has_key": F.col("key").isNotNull(), "_key": F.coalesce("key", F.lit("")), "_one": F.col("covered").cast("long")})
    counted = prefix.running_sum_before(marked, group, "offset", "_one", out="_breaks").where("NOT covered")
    totals = counted.groupBy(*group, "_breaks").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("total_count").cast("long").alias("total_count"),
        F.sum("total_number").cast("long").alias("total_number"),
        F.min("min_log_ms").alias("min_log_ms"),
        F.max("max_log_ms").alias("max_log_ms"),
    )
    columns = ["min_offset", "max_offset", "total_count", "total_number", "min_log_ms", "max_log_ms"]
    return totals.select("test_number", "partition", F.when(F.col("_has_key"), F.col("_key")).alias("key"), *columns)


def validate_windows(recounted: DataFrame) -> DataFrame:
    """Per run and window start: reported count against recount, over all products."""
    return recounted.groupBy("test_number", "window_start").agg(
        F.sum("total_count").cast("long").alias("output_number"),
        F.sum("recount").cast("long").alias("purchases_number"),
    ).select(
        "test_number",
        F.timestamp_millis("window_start").alias("timestamp"),
        "output_number",
        "purchases_number",
    )


def validate_units_windows(recounted: DataFrame) -> DataFrame:
    """Per run and window start: reported units against credited units."""
    return recounted.groupBy("test_number", "window_start").agg(
        F.sum(F.coalesce(F.col("total_number"), F.lit(0))).cast("long").alias("output_units"),
        F.sum("units").cast("long").alias("purchases_units"),
    ).select(
        "test_number",
        F.timestamp_millis("window_start").alias("timestamp"),
        "output_units",
        "purchases_units",
    )


def validate_batches(recounted: DataFrame) -> DataFrame:
    """One row per distinct batch result, stamped with its earliest ingestion second."""
    return recounted.select(
        "test_number",
        second_timestamp("min_ingest_ms").alias("timestamp"),
        "product",
        "min_offset",
        "out_ms",
        F.col("total_count").alias("output_number"),
        F.col("recount").alias("purchases_number"),
    )
