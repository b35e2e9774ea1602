"""Shared inputs of the jobs: decoded logs and distinct results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregate, decode
from ..sources.tables import read_log, read_table


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runs")


def purchase_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "purchase_log")


def purchases(spark: SparkSession, folder: str, distinct: bool = True, runs: DataFrame | None = None) -> DataFrame:
    """Decoded purchases; ``distinct=False`` keeps archive repeats for later de-duplication.

    With ``runs`` (a frame of test numbers) only those runs' records are
    decoded: the filter is applied to the raw log, before any JSON is parsed.
    """
    log = purchase_log(spark, folder)
    if runs is not None:
        log = log.join(runs.select("test_number"), "test_number", "left_semi")
    return decode.decode_purchases(log, distinct=distinct)


def runs_of_mode(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """Runs whose job is ``mode``, with their labels."""
    from pyspark.sql import functions as F

    return runs(spark, folder).where(F.col("job") == mode).select("test_number", "job", "fault")


def window_results(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_window_results(read_log(spark, folder, "window_output_log"))


def batch_results(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_batch_results(read_log(spark, folder, "batch_output_log"))


def window_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.distinct_window_results(window_results(spark, folder))


def batch_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.distinct_batch_results(batch_results(spark, folder))
