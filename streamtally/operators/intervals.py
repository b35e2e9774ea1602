"""First-match interval crediting: the recount join of the audit.

A purchase (a point: log time or offset) matches every result of its run and
product whose range contains it, but may credit only one of them, the first
in a fixed order.  Joining purchases to results directly would compare each
purchase with every result of its product, and picking a winner per purchase
would shuffle every purchase again.

Instead the small side is prepared first: result ranges are cut at bucket
edges of width ``width`` and at every range boundary into disjoint segments,
and each segment keeps only the result that wins it.  Purchases then meet
at most one segment through an equi-join on (run, product, bucket) with a
range check, and the credit per result is a map-side-combined count.

Products are compared null-safely through two plain key columns (is-null
flag and text), so the join stays a hash or sort-merge equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import floor_div
from ..schemas import RECORD_ID
from ..session import materialize

KEYS = ["test_number", "_pnull", "_ptext"]


def with_product_key(df: DataFrame, product: str = "product") -> DataFrame:
    return df.withColumn("_pnull", F.col(product).isNull()).withColumn("_ptext", F.coalesce(F.col(product), F.lit("")))


def _ranges(results: DataFrame, lo, hi, order: list[str]) -> DataFrame:
    keyed = with_product_key(results)
    return keyed.select(*KEYS, lo.alias("_lo"), hi.alias("_hi"), F.struct(*order).alias("win")).where(
        F.col("_lo") < F.col("_hi")
    )


def _clip_wide(ranges: DataFrame, points: DataFrame, point_col: str, width: int, max_buckets: int) -> DataFrame:
    """Clip ranges spanning more than ``max_buckets`` buckets to their key's data.

    Only runs when such ranges exist (checked on the small side), so normal
    audits never scan the points for it.  Clipping changes no credit: a
    range is cut only where its key has no points.
    """
    n_buckets = floor_div(F.col("_hi") - 1, width) - floor_div("_lo", width) + 1
    wide = ranges.where(n_buckets > max_buckets)
    if wide.limit(1).count() == 0:
        return ranges
    wide_keys = wide.select(*KEYS).distinct()
    bounds = (
        with_product_key(points)
        .join(wide_keys, KEYS, "left_semi")
        .groupBy(*KEYS)
        .agg(F.min(point_col).alias("_pmin"), (F.max(point_col) + 1).alias("_pmax"))
    )
    clipped = (
        wide.join(bounds, KEYS, "inner")
        .withColumn("_lo", F.greatest("_lo", "_pmin"))
        .withColumn("_hi", F.least("_hi", "_pmax"))
        .where(F.col("_lo") < F.col("_hi"))
        .drop("_pmin", "_pmax")
    )
    return ranges.where(n_buckets <= max_buckets).unionByName(clipped)


def winning_segments(ranges: DataFrame, width: int) -> DataFrame:
    """Disjoint segments [seg_lo, seg_hi) per (run, product, bucket) with their winner."""
    exploded = ranges.withColumn(
        "_bucket", F.explode(F.sequence(floor_div("_lo", width), floor_div(F.col("_hi") - 1, width)))
    )
    b_lo = F.greatest(F.col("_lo"), F.col("_bucket") * width)
    b_hi = F.least(F.col("_hi"), (F.col("_bucket") + 1) * width)
    bounds = exploded.select(*KEYS, "_bucket", F.explode(F.array(b_lo, b_hi)).alias("_b")).distinct()
    w = Window.partitionBy(*KEYS, "_bucket").orderBy("_b")
    segments = (
        bounds.withColumn("seg_hi", F.lead("_b").over(w))
        .where(F.col("seg_hi").isNotNull())
        .withColumnRenamed("_b", "seg_lo")
    )
    covering = segments.join(exploded, KEYS + ["_bucket"]).where(
        (F.col("_lo") <= F.col("seg_lo")) & (F.col("seg_lo") < F.col("_hi"))
    )
    return covering.groupBy(*KEYS, "_bucket", "seg_lo", "seg_hi").agg(F.min("win").alias("win"))


def segments_for(
    results: DataFrame,
    points: DataFrame,
    point_col: str,
    lo,
    hi,
    order: list[str],
    width: int,
    max_buckets: int = 4096,
) -> DataFrame:
    """Winning segments of ``results`` ranges [lo, hi) (columns or expressions).

    The ranges (the small side) are written once to the shared folder: the
    width check, the segment bounds and the covering join all read them.
    """
    ranges = materialize(_ranges(results, lo, hi, order))
    return winning_segments(_clip_wide(ranges, points, point_col, width, max_buckets), width)


def _probe(points: DataFrame, point_col: str, width: int) -> DataFrame:
    return with_product_key(points).withColumn("_bucket", floor_div(point_col, width))


def credit(points: DataFrame, segments: DataFrame, point_col: str, width: int) -> DataFrame:
    """Points with the winning result (``win``) of the segment that holds them.

    ``points`` may still hold archive repeats; they are dropped after the
    join, on the join's own partitioning, so no extra shuffle is needed.
    """
    p = _probe(points, point_col, width)
    joined = p.join(segments, KEYS + ["_bucket"]).where(
        (F.col("seg_lo") <= F.col(point_col)) & (F.col(point_col) < F.col("seg_hi"))
    )
    return joined.dropDuplicates(KEYS + ["_bucket"] + RECORD_ID)


def uncovered(points: DataFrame, segments: DataFrame, point_col: str, width: int) -> DataFrame:
    """Points that no segment holds, archive repeats dropped."""
    p = _probe(points, point_col, width).alias("p")
    s = segments.alias("s")
    cond = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in KEYS + ["_bucket"]] + [
        F.col("s.seg_lo") <= F.col(f"p.{point_col}"),
        F.col(f"p.{point_col}") < F.col("s.seg_hi"),
    ]
    out = p.join(s, cond, "left_anti")
    return out.dropDuplicates(KEYS + ["_bucket"] + RECORD_ID).drop(*KEYS[1:], "_bucket")


def with_cover(points: DataFrame, segments: DataFrame, point_col: str, width: int) -> DataFrame:
    """Distinct ``points`` with ``covered``: whether a segment holds them (never more than one does)."""
    p, s = _probe(points, point_col, width).alias("p"), segments.alias("s")
    inside = (F.col("s.seg_lo") <= F.col(f"p.{point_col}")) & (F.col(f"p.{point_col}") < F.col("s.seg_hi"))
    same = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in KEYS + ["_bucket"]]
    return p.join(s, [*same, inside], "left").select(*(f"p.{c}" for c in points.columns), F.col("s.seg_lo").isNotNull().alias("covered"))


def recount(results: DataFrame, credited: DataFrame, fields: list[str]) -> DataFrame:
    """Each distinct result with ``recount`` (credited points) and ``units``.

    Results nobody credited keep 0.  Written as union + group-by instead of
    a join back, so null-valued fields match without special handling.
    """
    got = credited.groupBy("win").agg(
        F.count(F.lit(1)).alias("recount"),
        F.sum(F.coalesce(F.col("number"), F.lit(0))).cast("long").alias("units"),
    )
    back = got.select(*[F.col(f"win.{f}").alias(f) for f in fields], "recount", "units")
    zero = results.select(*fields, F.lit(0).cast("long").alias("recount"), F.lit(0).cast("long").alias("units"))
    return (
        zero.unionByName(back)
        .groupBy(*fields)
        .agg(F.sum("recount").cast("long").alias("recount"), F.sum("units").cast("long").alias("units"))
    )
