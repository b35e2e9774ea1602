"""Encode purchases and results back into log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codecs import batch_result_json, purchase_json, window_result_json


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """Product as key, the generator's seven-field JSON (nulls written out) as value."""
    return purchases.select(
        "test_number",
        "partition",
        "offset",
        F.col("product").alias("key"),
        purchase_json("user_id", "product", "number", "created_ms").alias("value"),
    )


def encode_window_results(results: DataFrame) -> DataFrame:
    """Product as key, eight-field JSON with ISO UTC times as value."""
    return results.select(
        "test_number",
        F.col("product").alias("key"),
        window_result_json().alias("value"),
        "out_ms",
    )


def encode_batch_results(results: DataFrame) -> DataFrame:
    """Product as key, ten-field JSON with epoch-ms times as value."""
    return results.select(
        "test_number",
        F.col("product").alias("key"),
        batch_result_json().alias("value"),
        "out_ms",
    )
