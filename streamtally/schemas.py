"""Fixed schemas and column lists shared by every module."""

from pyspark.sql import types as T

# Spark's Kafka envelope, as archived with the run id in front.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("test_number", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A log record is identified by its run, partition and offset; rows of an
# archive that agree on these are copies of one record.
RECORD_ID = ["test_number", "partition", "offset"]

# Purchase payload as the stream jobs read it; unknown fields are ignored.
PURCHASE_JSON = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("product", T.VariantType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Window-mode result payload.  Totals are read as 64-bit integers.
WINDOW_RESULT_JSON = T.StructType(
    [
        T.StructField("totalCount", T.LongType()),
        T.StructField("totalNumber", T.LongType()),
        T.StructField("windowStart", T.StringType()),
        T.StructField("windowEnd", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("minimumSparkIngestionTimestamp", T.StringType()),
        T.StructField("minimumKafkaIngestionTimestamp", T.StringType()),
        T.StructField("endOfProcessingTimestamp", T.StringType()),
    ]
)

# Batch-mode result payload; all times are epoch milliseconds.
BATCH_RESULT_JSON = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("totalCount", T.LongType()),
        T.StructField("totalNumber", T.LongType()),
        T.StructField("minWindowKafkaTime", T.LongType()),
        T.StructField("maxWindowKafkaTime", T.LongType()),
        T.StructField("minWindowSparkTime", T.LongType()),
        T.StructField("maxWindowSparkTime", T.LongType()),
        T.StructField("minWindowOffset", T.LongType()),
        T.StructField("maxWindowOffset", T.LongType()),
        T.StructField("endOfProcessingTimestamp", T.LongType()),
    ]
)

PURCHASE_COLUMNS = [
    "test_number",
    "partition",
    "offset",
    "user_id",
    "product",
    "number",
    "created_ms",
    "key",
    "log_ms",
]

WINDOW_RESULT_FIELDS = [
    "test_number",
    "product",
    "window_start",
    "window_end",
    "total_count",
    "total_number",
    "min_log_ms",
    "min_ingest_ms",
    "end_ms",
    "out_ms",
]

BATCH_RESULT_FIELDS = [
    "test_number",
    "product",
    "total_count",
    "total_number",
    "min_log_ms",
    "max_log_ms",
    "min_ingest_ms",
    "max_ingest_ms",
    "min_offset",
    "max_offset",
    "end_ms",
    "out_ms",
]

# Order in which a purchase picks the first of several matching results:
# earliest output time, then the range, then the remaining fields.
WINDOW_RESULT_ORDER = [
    "out_ms",
    "window_start",
    "window_end",
    "test_number",
    "product",
    "total_count",
    "total_number",
    "min_log_ms",
    "min_ingest_ms",
    "end_ms",
]

BATCH_RESULT_ORDER = [
    "out_ms",
    "min_offset",
    "max_offset",
    "test_number",
    "product",
    "total_count",
    "total_number",
    "min_log_ms",
    "max_log_ms",
    "min_ingest_ms",
    "max_ingest_ms",
    "end_ms",
]

WINDOW_MODE = "structured-streaming"
BATCH_MODE = "streaming"
