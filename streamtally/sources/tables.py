"""Read the archived logs, the run list and the dimension lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LOG_SCHEMA

LOG_TABLES = ("purchase_log", "window_output_log", "batch_output_log")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An archived log with its fixed envelope schema (never inferred)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(folder, name))


def read_kafka_log(spark: SparkSession, servers: str, topic: str, test_number: int) -> DataFrame:
    """Replay a whole topic from a broker, earliest to latest, as a bounded table.

    Needs Spark's Kafka connector on the class path.  The result has the same
    columns as an archived log, so every operator takes either.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        F.lit(test_number).cast("long").alias("test_number"),
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
