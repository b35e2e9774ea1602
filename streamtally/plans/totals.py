"""Totals and counts over the input log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregate, decode
from . import inputs


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and units per run, product and 5-second window, over the whole log."""
    return aggregate.window_totals(inputs.purchases(spark, folder))


def batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, 10-second log-time batch and record key: counts, units, time and offset ranges."""
    return aggregate.batch_totals(decode.seed_batch_totals(inputs.purchases(spark, folder)))


def batch_totals_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """As ``batch_totals`` with the log partition kept in the group."""
    return aggregate.batch_totals(decode.seed_batch_totals(inputs.purchases(spark, folder)), by_partition=True)


def distinct_window_results(spark: SparkSession, folder: str) -> DataFrame:
    """Window results collapsed when equal in every field, with their copy count."""
    return inputs.window_distinct(spark, folder)


def distinct_batch_results(spark: SparkSession, folder: str) -> DataFrame:
    """Batch results collapsed when equal in every field, with their copy count."""
    return inputs.batch_distinct(spark, folder)


def input_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: distinct records, raw rows and unreadable records."""
    return aggregate.input_count(inputs.purchases(spark, folder, distinct=False))


def input_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per run and log-time second."""
    return aggregate.input_rate(decode.keyed_records(inputs.purchase_log(spark, folder)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the three products with most units."""
    return aggregate.top_products(inputs.purchases(spark, folder))


def distinct_shoppers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and product, records and an estimate of distinct users."""
    return aggregate.distinct_shoppers_approx(inputs.purchases(spark, folder))
