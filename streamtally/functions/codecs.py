"""JSON codecs for purchases and results, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BATCH_RESULT_JSON, PURCHASE_JSON, WINDOW_RESULT_JSON
from .clocks import col_, iso_to_ms, ms_to_iso_utc

# from_json in permissive mode: a broken payload gives null fields, a field
# of the wrong JSON type gives null for that field only.
_PERMISSIVE = {"mode": "PERMISSIVE"}


def utf8(c) -> Column:
    """Binary column -> UTF-8 text (null stays null)."""
    return col_(c).cast("string")


def parse_object(value, schema: T.StructType) -> Column:
    """JSON text -> struct; null unless the whole text is one object.

    A parser stops at the end of the first value, whatever follows.  As the
    only element of an array the text can't have anything after the object,
    unless it closes the array itself; only texts with such a bracket are
    parsed once more, as an object's field.
    """
    text = col_(value)
    options = {**_PERMISSIVE, "allowSingleQuotes": "false"}
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), T.StructType([T.StructField("v", schema)]), options)
    closed = F.when(~F.contains(text, F.lit("]")) | field["v"].isNotNull(), text)
    elements = F.from_json(F.concat(F.lit("["), closed, F.lit("]")), T.ArrayType(schema), options)
    # Place 0 of a single element, a place beyond the end of several; a condition would parse twice.
    return F.get(elements, F.size(elements) * (F.size(elements) - 1))


def parse_purchase(value) -> Column:
    """Purchase JSON text -> struct(userId, product, number, timestamp).

    ``product`` stays a variant, to be read with ``json_text``.
    """
    return parse_object(value, PURCHASE_JSON)


def json_text(value) -> Column:
    """A variant's text if it is a JSON string, else null."""
    variant = col_(value)
    return F.when(F.schema_of_variant(variant) == "STRING", F.variant_get(variant, "$", "string"))


def parse_window_result(value) -> Column:
    return parse_object(value, WINDOW_RESULT_JSON)


def parse_batch_result(value) -> Column:
    return parse_object(value, BATCH_RESULT_JSON)


def purchase_json(user_id, product, number, created_ms) -> Column:
    """The seven-field purchase JSON the generator writes; nulls written out."""
    return F.to_json(
        F.struct(
            col_(user_id).cast("int").alias("userId"),
            col_(product).alias("product"),
            col_(number).cast("int").alias("number"),
            col_(created_ms).cast("long").alias("timestamp"),
            F.lit(None).cast("long").alias("sparkIngestionTime"),
            F.lit(None).cast("long").alias("kafkaIngestionTime"),
            col_(product).alias("key"),
        ),
        {"ignoreNullFields": "false"},
    )


def window_result_json(
    total_count="total_count",
    total_number="total_number",
    window_start="window_start",
    window_end="window_end",
    product="product",
    min_ingest_ms="min_ingest_ms",
    min_log_ms="min_log_ms",
    end_ms="end_ms",
) -> Column:
    """Eight-field window result JSON with ISO UTC times; null fields left out."""
    return F.to_json(
        F.struct(
            col_(total_count).alias("totalCount"),
            col_(total_number).alias("totalNumber"),
            ms_to_iso_utc(window_start).alias("windowStart"),
            ms_to_iso_utc(window_end).alias("windowEnd"),
            col_(product).alias("product"),
            ms_to_iso_utc(min_ingest_ms).alias("minimumSparkIngestionTimestamp"),
            ms_to_iso_utc(min_log_ms).alias("minimumKafkaIngestionTimestamp"),
            ms_to_iso_utc(end_ms).alias("endOfProcessingTimestamp"),
        )
    )


def batch_result_json(
    product="product",
    total_count="total_count",
    total_number="total_number",
    min_log_ms="min_log_ms",
    max_log_ms="max_log_ms",
    min_ingest_ms="min_ingest_ms",
    max_ingest_ms="max_ingest_ms",
    min_offset="min_offset",
    max_offset="max_offset",
    end_ms="end_ms",
) -> Column:
    """Ten-field batch result JSON with epoch-millisecond times; nulls written out."""
    return F.to_json(
        F.struct(
            col_(product).alias("product"),
            col_(total_count).alias("totalCount"),
            col_(total_number).alias("totalNumber"),
            col_(min_log_ms).alias("minWindowKafkaTime"),
            col_(max_log_ms).alias("maxWindowKafkaTime"),
            col_(min_ingest_ms).alias("minWindowSparkTime"),
            col_(max_ingest_ms).alias("maxWindowSparkTime"),
            col_(min_offset).alias("minWindowOffset"),
            col_(max_offset).alias("maxWindowOffset"),
            col_(end_ms).alias("endOfProcessingTimestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def window_result_columns(j: Column) -> list[Column]:
    """Parsed window result struct -> result columns in epoch ms."""
    return [
        j["product"].alias("product"),
        iso_to_ms(j["windowStart"]).alias("window_start"),
        iso_to_ms(j["windowEnd"]).alias("window_end"),
        j["totalCount"].alias("total_count"),
        j["totalNumber"].alias("total_number"),
        iso_to_ms(j["minimumKafkaIngestionTimestamp"]).alias("min_log_ms"),
        iso_to_ms(j["minimumSparkIngestionTimestamp"]).alias("min_ingest_ms"),
        iso_to_ms(j["endOfProcessingTimestamp"]).alias("end_ms"),
    ]


def batch_result_columns(j: Column) -> list[Column]:
    """Parsed batch result struct -> result columns."""
    return [
        j["product"].alias("product"),
        j["totalCount"].alias("total_count"),
        j["totalNumber"].alias("total_number"),
        j["minWindowKafkaTime"].alias("min_log_ms"),
        j["maxWindowKafkaTime"].alias("max_log_ms"),
        j["minWindowSparkTime"].alias("min_ingest_ms"),
        j["maxWindowSparkTime"].alias("max_ingest_ms"),
        j["minWindowOffset"].alias("min_offset"),
        j["maxWindowOffset"].alias("max_offset"),
        j["endOfProcessingTimestamp"].alias("end_ms"),
    ]
