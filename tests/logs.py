"""Build small archived logs in tests.  Every value here is made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from streamtally.schemas import LOG_SCHEMA

ORIGIN = 1656000000000  # an epoch-ms origin divisible by 5000


def purchase_value(product, number, user=1, created=None, extra=None):
    body = {"userId": user, "product": product, "number": number, "timestamp": created}
    if extra:
        body.update(extra)
    return json.dumps(body, separators=(",", ":"))


def log_df(spark, rows):
    """rows: (test_number, partition, offset, key, value_text, log_ms)."""
    data = [
        (
            t,
            None if k is None else k.encode("utf-8"),
            None if v is None else v.encode("utf-8"),
            "purchases",
            p,
            o,
            ms,
        )
        for (t, p, o, k, v, ms) in rows
    ]
    df = spark.createDataFrame(
        data, "test_number long, key binary, value binary, topic string, partition int, offset long, ms long"
    )
    return df.select(*[c for c in LOG_SCHEMA.fieldNames() if c != "timestamp"], F.timestamp_millis("ms").alias("timestamp")).select(
        *LOG_SCHEMA.fieldNames()
    )


def shared_input(spark, test_number=1):
    """The eight purchases of the worked examples, all in one partition."""
    rows = [
        (0, "A", 2, 0),
        (1, "A", 3, 4999),
        (2, "B", 1, 1000),
        (3, "A", 4, 5000),
        (4, "A", 1, 3500),
        (5, "B", 5, 7000),
        (6, "A", 7, 2000),
        (7, "B", 2, 12000),
    ]
    return log_df(
        spark,
        [(test_number, 0, o, p, purchase_value(p, n, created=ORIGIN + ms), ORIGIN + ms) for (o, p, n, ms) in rows],
    )


def window_result_value(product, start, count, number, min_log, min_ingest, end):
    from datetime import datetime, timezone

    def iso(ms):
        return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"

    body = {
        "totalCount": count,
        "totalNumber": number,
        "windowStart": iso(start),
        "windowEnd": iso(start + 5000),
        "product": product,
        "minimumSparkIngestionTimestamp": iso(min_ingest),
        "minimumKafkaIngestionTimestamp": iso(min_log),
        "endOfProcessingTimestamp": iso(end),
    }
    return json.dumps({k: v for k, v in body.items() if v is not None})


def batch_result_value(product, count, number, min_log, max_log, min_off, max_off, ingest=0, end=0):
    return json.dumps(
        {
            "product": product,
            "totalCount": count,
            "totalNumber": number,
            "minWindowKafkaTime": min_log,
            "maxWindowKafkaTime": max_log,
            "minWindowSparkTime": ingest,
            "maxWindowSparkTime": ingest,
            "minWindowOffset": min_off,
            "maxWindowOffset": max_off,
            "endOfProcessingTimestamp": end,
        }
    )
