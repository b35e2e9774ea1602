"""Data-quality jobs over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.clocks import epoch_ms
from ..operators import aggregate, decode, generate, quality, reports
from ..sources.tables import LOG_TABLES, read_log, read_table
from . import inputs

WATERMARK_DELAYS_MS = (0, 1000, 2000, 5000, 10_000, 30_000, 60_000, 300_000, 600_000)


def late_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Records behind their partition's log time by more than the 2-second watermark."""
    rows = inputs.purchase_log(spark, folder).select("test_number", "partition", "offset", epoch_ms("timestamp").alias("log_ms"))
    return quality.late_purchases(rows)


def watermark_choice(spark: SparkSession, folder: str, delays_ms: tuple[int, ...] = WATERMARK_DELAYS_MS) -> DataFrame:
    """Per run and candidate watermark delay: records dropped as late and window totals that suffer."""
    return quality.watermark_choice(inputs.purchases(spark, folder, distinct=False), list(delays_ms))


def producer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records the producer wrote at more than one offset of a partition."""
    return quality.producer_duplicates(inputs.purchase_log(spark, folder))


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Record positions held more than once, in all three logs."""
    parts = [quality.archive_duplicates(read_log(spark, folder, name), name) for name in LOG_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key differs from the payload's product."""
    return quality.key_payload_mismatch(inputs.purchases(spark, folder), read_table(spark, folder, "products"))


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases naming a user or product missing from the dimension lists."""
    return quality.orphan_purchases(
        inputs.purchases(spark, folder), read_table(spark, folder, "shoppers"), read_table(spark, folder, "products")
    )


def partition_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How each record key spreads over log partitions."""
    return quality.partition_spread(decode.keyed_records(inputs.purchase_log(spark, folder)))


def rate_cap_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds over the run's rate cap."""
    rates = aggregate.input_rate(decode.keyed_records(inputs.purchase_log(spark, folder)))
    return quality.rate_cap_violations(rates, inputs.runs(spark, folder))


def decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable or incomplete payloads per run by first reason."""
    return quality.decode_errors(inputs.purchase_log(spark, folder))


def limit_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """The input log after the generator's per-second quota of its run."""
    return generate.limit_per_second(inputs.purchases(spark, folder, distinct=False), inputs.runs(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and log partition: volume, share, keys and peak per-second rate."""
    return reports.partition_load(decode.keyed_records(inputs.purchase_log(spark, folder)))
