"""Tables stored per run, where storing a run again replaces it.

Each write goes to a folder of its own, ``version=<n>``, in every table.  A
commit then lists the runs that the write covers, also those without rows.
Readers take a run's rows from its latest committed version only.  So a run's
tables change together, at the commit; a write that fails before it changes
nothing; and nothing stale remains visible, even where a run has no rows any more.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "commits"


def write_runs(tables: dict[str, DataFrame], runs: DataFrame, root: str, partition_by: list[str]) -> None:
    """Store ``tables`` for all ``runs`` (a column ``test_number``) under ``root``."""
    version = time.time_ns()
    for name, df in tables.items():
        # One run's rows go to few tasks, so that a run has few files.
        spread = df.hint("rebalance", *partition_by)
        spread.write.mode("append").partitionBy(*partition_by).parquet(f"{root}/{name}/version={version}")
    runs.select("test_number").distinct().coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}/version={version}")


def read_runs(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The stored rows of table ``name``, each run as last committed; empty before the first commit."""
    columns = [f.name for f in spark.createDataFrame([], schema).schema]
    try:
        commits = spark.read.schema("test_number bigint, version bigint").parquet(f"{root}/{COMMITS}")
        rows = spark.read.schema(f"{schema}, version bigint").parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = commits.groupBy("test_number").agg(F.max("version").alias("version"))
    return rows.join(latest, ["test_number", "version"]).select(*columns)
