"""Running aggregates over very long ordered groups, without one task per group.

A running max or count over a whole log partition (ordered by offset) is a
window over a group that can hold a large share of all rows.  These helpers
scan in two levels instead: per-block aggregates (blocks of ``block``
consecutive order values), an exclusive running aggregate over the block
table, which is ``block`` times smaller, and a window within each block.
Every window then holds at most ``block`` rows or one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import floor_div

DEFAULT_BLOCK = 1 << 16


def _blocks_before(d: DataFrame, group_cols: list[str], value: str, fn) -> DataFrame:
    """Per block, ``fn`` (max or sum) of ``value`` over all earlier blocks of the group."""
    blocks = d.groupBy(*group_cols, "_blk").agg(fn(value).alias("_bval"))
    w = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_before", fn("_bval").over(w)).drop("_bval")


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out: str = "prior_max",
    block: int = DEFAULT_BLOCK,
    repeats: bool = False,
) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over earlier rows of the group (null for the first).

    ``order_col`` must be an integer that is unique within the group, or with
    ``repeats`` one whose rows are copies; then one of them is kept.
    """
    d = df.withColumn("_blk", floor_div(order_col, block))
    blocks = _blocks_before(d, group_cols, value_col, F.max)
    if repeats:
        # Copies change no maximum; they are dropped on the partitioning that the window needs.
        # These narrow rows compress well: merged by their size on disk, partitions would outgrow a task's memory.
        partitions = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        d = d.repartition(partitions, *group_cols, "_blk").dropDuplicates([*group_cols, "_blk", order_col])
    w = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inblk", F.max(value_col).over(w))
    return (
        d.join(blocks, group_cols + ["_blk"])
        .withColumn(out, F.greatest("_before", "_inblk"))
        .drop("_blk", "_before", "_inblk")
    )


def running_sum_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str | None = None,
    out: str = "before",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` (or row count) over earlier rows of the group.

    ``order_col`` must be an integer that is unique within the group.  The
    first row gets 0.
    """
    value = F.lit(1).cast("long") if value_col is None else F.col(value_col).cast("long")
    d = df.withColumn("_blk", floor_div(order_col, block)).withColumn("_v", value)
    blocks = _blocks_before(d, group_cols, "_v", F.sum)
    w = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inblk", F.sum("_v").over(w))
    return (
        d.join(blocks, group_cols + ["_blk"])
        .withColumn(out, F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_inblk"), F.lit(0)))
        .drop("_blk", "_before", "_inblk", "_v")
    )
