"""Clock codecs: ISO text in UTC whatever the session zone, and back to epoch milliseconds."""

import random

from pyspark.sql import functions as F

from streamtally.functions.clocks import floor_div, floor_to, iso_to_ms, ms_to_iso_utc, trunc_div


def test_iso_round_trip_under_a_non_utc_session_zone(spark):
    rnd = random.Random(3)
    # Millisecond instants around the spring and autumn clock changes of 2026, plus random ones.
    values = [1774746000000 + d for d in range(-3_600_000, 3_600_001, 900_000)]
    values += [1792890000000 + d for d in range(-3_600_000, 3_600_001, 900_000)]
    values += [rnd.randint(0, 4_000_000_000_000) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = df.select("ms", ms_to_iso_utc("ms").alias("iso")).select("ms", "iso", iso_to_ms("iso").alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        assert r["back"] == r["ms"], r
        assert r["iso"].endswith("Z") and len(r["iso"]) == 24


def test_floors_and_truncation(spark):
    df = spark.createDataFrame([(x,) for x in (-10001, -10000, -1, 0, 1, 9999, 10000)], "x long")
    rows = df.select("x", floor_to("x", 5000).alias("f"), floor_div("x", 10000).alias("d"),
                     trunc_div(F.col("x"), F.lit(10000)).alias("t")).collect()
    for r in rows:
        assert r["f"] == r["x"] - r["x"] % 5000
        assert r["d"] == r["x"] // 10000
        assert r["t"] == int(r["x"] / 10000)
