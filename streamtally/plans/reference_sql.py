"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly from the tables, with the
tables available as views under their names.  The tests run them in DuckDB
and compare with the Spark jobs; they are written for clarity, not speed.
"""

# -- shared building blocks ---------------------------------------------------

# Distinct input records with their payload decoded as the jobs decode it:
# broken or non-object JSON gives null fields, and a field of the wrong
# JSON type (a string quantity, say) is null.
_PURCHASES = """
raw_rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset")
         test_number, "partition", "offset",
         CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v,
         epoch_us("timestamp") // 1000 AS log_ms
  FROM purchase_log
),
valid_rec AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS v0 FROM raw_rec
),
obj_rec AS (
  SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS j FROM valid_rec
),
purchases AS (
  SELECT test_number, "partition", "offset",
    CASE WHEN json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(j, '$.userId') AS INTEGER) IS NOT NULL
         THEN CAST(json_extract_string(j, '$.userId') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
    CASE WHEN json_type(j, '$.number') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(j, '$.number') AS INTEGER) IS NOT NULL
         THEN CAST(json_extract_string(j, '$.number') AS INTEGER) END AS number,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS created_ms,
    key, log_ms
  FROM obj_rec
)"""

# Decoded window results: records holding a count, window bounds and clocks.
_WINDOW_RESULTS = """
wraw AS (
  SELECT DISTINCT ON (test_number, "partition", "offset")
         test_number, "partition", "offset",
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v,
         epoch_us("timestamp") // 1000 AS out_ms
  FROM window_output_log
),
wvalid AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS v0 FROM wraw),
wobj AS (SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS j FROM wvalid),
wparsed AS (
  SELECT test_number, "partition", "offset",
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
    epoch_ms(TRY_CAST(json_extract_string(j, '$.windowStart') AS TIMESTAMPTZ)) AS window_start,
    epoch_ms(TRY_CAST(json_extract_string(j, '$.windowEnd') AS TIMESTAMPTZ)) AS window_end,
    CASE WHEN json_type(j, '$.totalCount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.totalCount') AS BIGINT) END AS total_count,
    CASE WHEN json_type(j, '$.totalNumber') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.totalNumber') AS BIGINT) END AS total_number,
    epoch_ms(TRY_CAST(json_extract_string(j, '$.minimumKafkaIngestionTimestamp') AS TIMESTAMPTZ)) AS min_log_ms,
    epoch_ms(TRY_CAST(json_extract_string(j, '$.minimumSparkIngestionTimestamp') AS TIMESTAMPTZ)) AS min_ingest_ms,
    epoch_ms(TRY_CAST(json_extract_string(j, '$.endOfProcessingTimestamp') AS TIMESTAMPTZ)) AS end_ms,
    out_ms
  FROM wobj
),
window_results AS (
  SELECT * FROM wparsed
  WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND total_count IS NOT NULL
    AND min_log_ms IS NOT NULL AND min_ingest_ms IS NOT NULL AND end_ms IS NOT NULL
),
window_distinct AS (
  SELECT test_number, product, window_start, window_end, total_count, total_number,
         min_log_ms, min_ingest_ms, end_ms, out_ms, count(*) AS copies
  FROM window_results
  GROUP BY ALL
)"""


def _long(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT) END"
    )


# Decoded batch results: records holding all nine integer fields.
_BATCH_RESULTS = f"""
braw AS (
  SELECT DISTINCT ON (test_number, "partition", "offset")
         test_number, "partition", "offset",
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v,
         epoch_us("timestamp") // 1000 AS out_ms
  FROM batch_output_log
),
bvalid AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS v0 FROM braw),
bobj AS (SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS j FROM bvalid),
bparsed AS (
  SELECT test_number, "partition", "offset",
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
    {_long('totalCount')} AS total_count,
    {_long('totalNumber')} AS total_number,
    {_long('minWindowKafkaTime')} AS min_log_ms,
    {_long('maxWindowKafkaTime')} AS max_log_ms,
    {_long('minWindowSparkTime')} AS min_ingest_ms,
    {_long('maxWindowSparkTime')} AS max_ingest_ms,
    {_long('minWindowOffset')} AS min_offset,
    {_long('maxWindowOffset')} AS max_offset,
    {_long('endOfProcessingTimestamp')} AS end_ms,
    out_ms
  FROM bobj
),
batch_results AS (
  SELECT * FROM bparsed
  WHERE total_count IS NOT NULL AND total_number IS NOT NULL AND min_log_ms IS NOT NULL
    AND max_log_ms IS NOT NULL AND min_ingest_ms IS NOT NULL AND max_ingest_ms IS NOT NULL
    AND min_offset IS NOT NULL AND max_offset IS NOT NULL AND end_ms IS NOT NULL
),
batch_distinct AS (
  SELECT test_number, product, total_count, total_number, min_log_ms, max_log_ms,
         min_ingest_ms, max_ingest_ms, min_offset, max_offset, end_ms, out_ms, count(*) AS copies
  FROM batch_results
  GROUP BY ALL
)"""

# Each purchase credits the first matching window result only.
_WINDOW_CREDIT = """
wmatch AS (
  SELECT p.test_number, p."partition", p."offset", p.number,
         r.product AS r_product, r.window_start, r.window_end, r.total_count, r.total_number,
         r.min_log_ms, r.min_ingest_ms, r.end_ms, r.out_ms,
         row_number() OVER (
           PARTITION BY p.test_number, p."partition", p."offset"
           ORDER BY r.out_ms, r.window_start, r.window_end, r.test_number, r.product NULLS FIRST,
                    r.total_count, r.total_number NULLS FIRST, r.min_log_ms, r.min_ingest_ms, r.end_ms
         ) AS rn
  FROM purchases p JOIN window_distinct r
    ON p.test_number = r.test_number AND p.product IS NOT DISTINCT FROM r.product
   AND r.window_start <= p.log_ms AND p.log_ms < r.window_end
),
wcredit AS (
  SELECT test_number, r_product AS product, window_start, window_end, total_count, total_number,
         min_log_ms, min_ingest_ms, end_ms, out_ms,
         count(*) AS n, sum(coalesce(number, 0)) AS units
  FROM wmatch WHERE rn = 1 GROUP BY ALL
),
wrecount AS (
  SELECT d.test_number, d.product, d.window_start, d.window_end, d.total_count, d.total_number,
         d.min_log_ms, d.min_ingest_ms, d.end_ms, d.out_ms,
         CAST(coalesce(c.n, 0) AS BIGINT) AS recount, CAST(coalesce(c.units, 0) AS BIGINT) AS units
  FROM window_distinct d LEFT JOIN wcredit c
    ON d.test_number = c.test_number AND d.product IS NOT DISTINCT FROM c.product
   AND d.window_start = c.window_start AND d.window_end = c.window_end
   AND d.total_count = c.total_count AND d.total_number IS NOT DISTINCT FROM c.total_number
   AND d.min_log_ms = c.min_log_ms AND d.min_ingest_ms = c.min_ingest_ms
   AND d.end_ms = c.end_ms AND d.out_ms = c.out_ms
)"""

# Each purchase credits the first batch result whose closed offset range holds it.
_BATCH_CREDIT = """
bmatch AS (
  SELECT p.test_number, p."partition", p."offset",
         r.product AS r_product, r.total_count, r.total_number, r.min_log_ms, r.max_log_ms,
         r.min_ingest_ms, r.max_ingest_ms, r.min_offset, r.max_offset, r.end_ms, r.out_ms,
         row_number() OVER (
           PARTITION BY p.test_number, p."partition", p."offset"
           ORDER BY r.out_ms, r.min_offset, r.max_offset, r.test_number, r.product NULLS FIRST,
                    r.total_count, r.total_number, r.min_log_ms, r.max_log_ms, r.min_ingest_ms,
                    r.max_ingest_ms, r.end_ms
         ) AS rn
  FROM purchases p JOIN batch_distinct r
    ON p.test_number = r.test_number AND p.product IS NOT DISTINCT FROM r.product
   AND r.min_offset <= p."offset" AND p."offset" <= r.max_offset
),
bcredit AS (
  SELECT test_number, r_product AS product, total_count, total_number, min_log_ms, max_log_ms,
         min_ingest_ms, max_ingest_ms, min_offset, max_offset, end_ms, out_ms, count(*) AS n
  FROM bmatch WHERE rn = 1 GROUP BY ALL
),
brecount AS (
  SELECT d.test_number, d.product, d.total_count, d.total_number, d.min_log_ms, d.max_log_ms,
         d.min_ingest_ms, d.max_ingest_ms, d.min_offset, d.max_offset, d.end_ms, d.out_ms,
         CAST(coalesce(c.n, 0) AS BIGINT) AS recount
  FROM batch_distinct d LEFT JOIN bcredit c
    ON d.test_number = c.test_number AND d.product IS NOT DISTINCT FROM c.product
   AND d.total_count = c.total_count AND d.total_number = c.total_number
   AND d.min_log_ms = c.min_log_ms AND d.max_log_ms = c.max_log_ms
   AND d.min_ingest_ms = c.min_ingest_ms AND d.max_ingest_ms = c.max_ingest_ms
   AND d.min_offset = c.min_offset AND d.max_offset = c.max_offset
   AND d.end_ms = c.end_ms AND d.out_ms = c.out_ms
)"""

_FLOOR5 = "(log_ms - ((log_ms % 5000) + 5000) % 5000)"
_FLOOR10 = "(log_ms - ((log_ms % 10000) + 10000) % 10000)"

# -- per-job reference queries ------------------------------------------------

DECODE_PURCHASES_SQL = f"WITH {_PURCHASES} SELECT * FROM purchases"

KEYED_RECORDS_SQL = """
SELECT DISTINCT ON (test_number, "partition", "offset")
       test_number,
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
       "partition", "offset", epoch_us("timestamp") // 1000 AS log_ms
FROM purchase_log"""

SEED_BATCH_TOTALS_SQL = f"""WITH {_PURCHASES}
SELECT test_number, "partition", "offset", key, CAST(1 AS BIGINT) AS total_count,
       CAST(number AS BIGINT) AS total_number, log_ms AS min_log_ms, log_ms AS max_log_ms,
       "offset" AS min_offset, "offset" AS max_offset
FROM purchases WHERE number IS NOT NULL"""

WINDOW_TOTALS_SQL = f"""WITH {_PURCHASES}
SELECT test_number, product, {_FLOOR5} AS window_start, {_FLOOR5} + 5000 AS window_end,
       count(number) AS total_count, CAST(sum(number) AS BIGINT) AS total_number, min(log_ms) AS min_log_ms
FROM purchases GROUP BY ALL"""

BATCH_TOTALS_SQL = f"""WITH {_PURCHASES}
SELECT test_number, {_FLOOR10} // 10000 AS batch_id, key,
       count(*) AS total_count, CAST(sum(number) AS BIGINT) AS total_number,
       min(log_ms) AS min_log_ms, max(log_ms) AS max_log_ms,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM purchases WHERE number IS NOT NULL GROUP BY ALL"""

BATCH_TOTALS_BY_PARTITION_SQL = f"""WITH {_PURCHASES}
SELECT test_number, {_FLOOR10} // 10000 AS batch_id, "partition", key,
       count(*) AS total_count, CAST(sum(number) AS BIGINT) AS total_number,
       min(log_ms) AS min_log_ms, max(log_ms) AS max_log_ms,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM purchases WHERE number IS NOT NULL GROUP BY ALL"""

INPUT_COUNT_SQL = f"""WITH {_PURCHASES}
SELECT r.test_number, r.n_records, l.n_rows, r.n_unreadable
FROM (SELECT test_number, count(*) AS n_records,
             count(*) FILTER (WHERE product IS NULL AND number IS NULL) AS n_unreadable
      FROM purchases GROUP BY test_number) r
JOIN (SELECT test_number, count(*) AS n_rows FROM purchase_log GROUP BY test_number) l USING (test_number)"""

INPUT_RATE_SQL = f"""WITH {_PURCHASES}
SELECT test_number, to_timestamp((log_ms - ((log_ms % 1000) + 1000) % 1000) // 1000) AS second, count(*) AS n
FROM purchases GROUP BY ALL"""

DECODE_WINDOW_RESULTS_SQL = f"WITH {_WINDOW_RESULTS} SELECT * FROM window_results"
DECODE_BATCH_RESULTS_SQL = f"WITH {_BATCH_RESULTS} SELECT * FROM batch_results"
DISTINCT_WINDOW_RESULTS_SQL = f"WITH {_WINDOW_RESULTS} SELECT * FROM window_distinct"
DISTINCT_BATCH_RESULTS_SQL = f"WITH {_BATCH_RESULTS} SELECT * FROM batch_distinct"

RECOUNT_BY_TIME_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_WINDOW_CREDIT}
SELECT * EXCLUDE (units) FROM wrecount"""

RECOUNT_BY_OFFSET_SQL = f"""WITH {_PURCHASES}, {_BATCH_RESULTS}, {_BATCH_CREDIT}
SELECT * FROM brecount"""

UNCOVERED_BY_TIME_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}
SELECT p.* FROM purchases p
WHERE NOT EXISTS (
  SELECT 1 FROM window_results r
  WHERE r.test_number = p.test_number AND r.product IS NOT DISTINCT FROM p.product
    AND r.window_start <= p.log_ms AND p.log_ms < r.window_end)"""

UNCOVERED_BY_OFFSET_SQL = f"""WITH {_PURCHASES}, {_BATCH_RESULTS}
SELECT p.* FROM purchases p
WHERE NOT EXISTS (
  SELECT 1 FROM batch_results r
  WHERE r.test_number = p.test_number AND r.product IS NOT DISTINCT FROM p.product
    AND r.min_offset <= p."offset" AND p."offset" <= r.max_offset)"""

VALIDATE_WINDOWS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_WINDOW_CREDIT}
SELECT test_number, make_timestamp(window_start * 1000) AS timestamp,
       CAST(sum(total_count) AS BIGINT) AS output_number, CAST(sum(recount) AS BIGINT) AS purchases_number
FROM wrecount GROUP BY test_number, window_start"""

VALIDATE_UNITS_WINDOWS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_WINDOW_CREDIT}
SELECT test_number, make_timestamp(window_start * 1000) AS timestamp,
       CAST(sum(coalesce(total_number, 0)) AS BIGINT) AS output_units, CAST(sum(units) AS BIGINT) AS purchases_units
FROM wrecount GROUP BY test_number, window_start"""

VALIDATE_BATCHES_SQL = f"""WITH {_PURCHASES}, {_BATCH_RESULTS}, {_BATCH_CREDIT}
SELECT test_number, to_timestamp((min_ingest_ms - ((min_ingest_ms % 1000) + 1000) % 1000) // 1000) AS timestamp,
       product, min_offset, out_ms, total_count AS output_number, recount AS purchases_number
FROM brecount"""

_RATE_FLOOR = """
rated_w AS (
  SELECT *, end_ms - min_ingest_ms AS dur,
         total_count // CASE WHEN (end_ms - min_ingest_ms) // 1000 = 0 THEN 1
                             ELSE (end_ms - min_ingest_ms) // 1000 END AS rate
  FROM window_distinct
)"""

_RATE_ROUNDED = """
rated_b AS (
  SELECT *, end_ms - min_ingest_ms AS dur,
         total_count // CASE WHEN (end_ms - min_ingest_ms) // 1000 = 0 THEN 1
                             WHEN (end_ms - min_ingest_ms) % 1000 > 650 THEN (end_ms - min_ingest_ms) // 1000 + 1
                             ELSE (end_ms - min_ingest_ms) // 1000 END AS rate
  FROM batch_distinct
)"""

RATE_FLOOR_SQL = f"""WITH {_WINDOW_RESULTS}, {_RATE_FLOOR}
SELECT test_number, product, window_start, min_ingest_ms, end_ms, out_ms, total_count, dur, rate FROM rated_w"""

RATE_ROUNDED_SQL = f"""WITH {_BATCH_RESULTS}, {_RATE_ROUNDED}
SELECT test_number, product, min_offset, min_ingest_ms, end_ms, out_ms, total_count, dur, rate FROM rated_b"""


def _throughput(rated: str) -> str:
    return f"""
SELECT test_number, to_timestamp(s) AS timestamp, CAST(sum(rate) AS BIGINT) AS throughput
FROM (
  SELECT test_number, rate,
         unnest(range((min_ingest_ms - ((min_ingest_ms % 1000) + 1000) % 1000) // 1000,
                      (end_ms - ((end_ms % 1000) + 1000) % 1000) // 1000)) AS s
  FROM {rated}
) GROUP BY ALL"""


THROUGHPUT_WINDOWS_SQL = f"WITH {_WINDOW_RESULTS}, {_RATE_FLOOR} {_throughput('rated_w')}"
THROUGHPUT_BATCHES_SQL = f"WITH {_BATCH_RESULTS}, {_RATE_ROUNDED} {_throughput('rated_b')}"

_SECOND_OF_MIN_LOG = "to_timestamp((min_log_ms - ((min_log_ms % 1000) + 1000) % 1000) // 1000)"

LATENCY_WINDOWS_SQL = f"""WITH {_WINDOW_RESULTS}
SELECT test_number, product, window_start, out_ms, out_ms - min_log_ms AS end_to_end_latency,
       out_ms - min_ingest_ms AS processing_latency, {_SECOND_OF_MIN_LOG} AS output_timestamp
FROM window_distinct"""

LATENCY_BATCHES_SQL = f"""WITH {_BATCH_RESULTS}
SELECT test_number, product, min_offset, out_ms, out_ms - min_log_ms AS end_to_end_latency,
       out_ms - min_ingest_ms AS processing_latency, {_SECOND_OF_MIN_LOG} AS output_timestamp
FROM batch_distinct"""

LABEL_RUN_SQL = f"""WITH {_WINDOW_RESULTS}, {_BATCH_RESULTS},
lat AS (
  SELECT test_number, out_ms - min_log_ms AS end_to_end_latency, out_ms - min_ingest_ms AS processing_latency,
         {_SECOND_OF_MIN_LOG} AS output_timestamp FROM window_distinct
  UNION ALL
  SELECT test_number, out_ms - min_log_ms, out_ms - min_ingest_ms, {_SECOND_OF_MIN_LOG} FROM batch_distinct
)
SELECT l.end_to_end_latency, l.processing_latency, l.output_timestamp, r.job, r.fault, l.test_number
FROM lat l JOIN runs r USING (test_number)"""


def _delay(expr: str) -> str:
    return f"""WITH {_WINDOW_RESULTS}, {_BATCH_RESULTS},
res AS (
  SELECT test_number, min_log_ms, min_ingest_ms, end_ms, out_ms FROM window_distinct
  UNION ALL
  SELECT test_number, min_log_ms, min_ingest_ms, end_ms, out_ms FROM batch_distinct
)
SELECT test_number, count(*) AS n_results, min({expr}) AS min_delay, max({expr}) AS max_delay,
       avg({expr}) AS avg_delay
FROM res GROUP BY test_number"""


SINK_DELAY_SQL = _delay("out_ms - end_ms")
INGESTION_DELAY_SQL = _delay("min_ingest_ms - min_log_ms")

ARCHIVE_DUPLICATES_SQL = """
SELECT 'purchase_log' AS source, test_number, "partition", "offset", count(*) AS n_rows
FROM purchase_log GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'window_output_log', test_number, "partition", "offset", count(*)
FROM window_output_log GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'batch_output_log', test_number, "partition", "offset", count(*)
FROM batch_output_log GROUP BY ALL HAVING count(*) > 1"""

PRODUCER_DUPLICATES_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number, "partition", "offset", key, value, "timestamp"
  FROM purchase_log WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT test_number, "partition", min("offset") AS first_offset, count(*) AS n_copies,
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key, epoch_us("timestamp") // 1000 AS log_ms
FROM rec GROUP BY test_number, "partition", rec.key, value, "timestamp" HAVING count(*) > 1"""

LATE_PURCHASES_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number, "partition", "offset",
         epoch_us("timestamp") // 1000 AS log_ms
  FROM purchase_log
),
seen AS (
  SELECT *, max(log_ms) OVER (PARTITION BY test_number, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rec
)
SELECT test_number, "partition", "offset", log_ms, prior_max - 2000 AS watermark_ms, prior_max - log_ms AS lateness_ms
FROM seen
WHERE prior_max IS NOT NULL AND (log_ms - ((log_ms % 5000) + 5000) % 5000) + 5000 <= prior_max - 2000"""

KEY_PAYLOAD_MISMATCH_SQL = f"""WITH {_PURCHASES}
SELECT test_number, "partition", "offset", key, product,
       key IN (SELECT product FROM products WHERE product IS NOT NULL) IS TRUE AS key_known,
       product IN (SELECT product FROM products WHERE product IS NOT NULL) IS TRUE AS product_known
FROM purchases
WHERE product IS NOT NULL AND (key IS NULL OR key <> product)"""

ORPHAN_PURCHASES_SQL = f"""WITH {_PURCHASES},
flags AS (
  SELECT *,
    user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL) AS bad_user,
    product IS NOT NULL AND product NOT IN (SELECT product FROM products WHERE product IS NOT NULL) AS bad_product
  FROM purchases
)
SELECT test_number, "partition", "offset", user_id, product,
       CASE WHEN bad_user AND bad_product THEN 'unknown_both' WHEN bad_user THEN 'unknown_user'
            ELSE 'unknown_product' END AS reason
FROM flags WHERE bad_user OR bad_product"""

PARTITION_SPREAD_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number, "partition", "offset",
         CASE WHEN key IS NOT NULL THEN decode(key) END AS key
  FROM purchase_log
),
per_part AS (SELECT test_number, key, "partition", count(*) AS n FROM rec GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_number, key ORDER BY n DESC, "partition") AS rn,
         sum(n) OVER (PARTITION BY test_number, key) AS n_records,
         count(*) OVER (PARTITION BY test_number, key) AS n_partitions
  FROM per_part
)
SELECT test_number, key, CAST(n_records AS BIGINT) AS n_records, n_partitions, "partition" AS main_partition,
       CAST(n_records - n AS BIGINT) AS off_main
FROM ranked WHERE rn = 1"""

RATE_CAP_VIOLATIONS_SQL = f"""WITH {_PURCHASES},
rate AS (
  SELECT test_number, (log_ms - ((log_ms % 1000) + 1000) % 1000) // 1000 AS s, count(*) AS n
  FROM purchases GROUP BY ALL
)
SELECT test_number, to_timestamp(s) AS second, n, r.rows_per_second AS cap, n - r.rows_per_second AS excess
FROM rate JOIN runs r USING (test_number) WHERE n > r.rows_per_second"""

TOP_PRODUCTS_SQL = f"""WITH {_PURCHASES},
units AS (
  SELECT test_number, product, CAST(sum(number) AS BIGINT) AS units FROM purchases
  WHERE product IS NOT NULL AND number IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_number ORDER BY units DESC, product COLLATE "binary") AS rank
  FROM units
)
SELECT test_number, CAST(rank AS INTEGER) AS rank, product, units FROM ranked WHERE rank <= 3"""

RUN_TIMELINE_SQL = f"""WITH {_PURCHASES},
spans AS (SELECT test_number, count(*) AS n_records, min(log_ms) AS first_log_ms, max(log_ms) AS last_log_ms
          FROM purchases GROUP BY test_number)
SELECT r.test_number, r.job, r.fault, r.events_planned, r.rows_per_second,
       coalesce(s.n_records, 0) AS n_records, s.first_log_ms, s.last_log_ms,
       s.last_log_ms - s.first_log_ms AS span_ms,
       CASE WHEN s.last_log_ms - s.first_log_ms > 0
            THEN coalesce(s.n_records, 0) * 1000.0 / (s.last_log_ms - s.first_log_ms) END AS achieved_rate,
       coalesce(s.n_records, 0) - r.events_planned AS extra_records
FROM runs r LEFT JOIN spans s USING (test_number)"""

READ_PRODUCTS_SQL = """
SELECT product, CAST(row_number() OVER (ORDER BY product COLLATE "binary") - 1 AS INTEGER) AS product_index
FROM (SELECT DISTINCT product FROM products WHERE product IS NOT NULL)"""

READ_SHOPPERS_SQL = """
WITH t AS (
  SELECT user_id,
         nullif(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g'), '') AS first_name,
         nullif(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g'), '') AS last_name
  FROM shoppers WHERE user_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_name COLLATE "binary" NULLS LAST,
                                                       last_name COLLATE "binary" NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n_rows
  FROM t
)
SELECT user_id, first_name, last_name, n_rows FROM ranked WHERE rn = 1"""

STREAM_LATE_DATA_SQL = f"""WITH {_PURCHASES},
counted AS (
  SELECT *, count(*) OVER (PARTITION BY test_number, "partition") AS n FROM purchases
),
split AS (SELECT *, CASE WHEN "offset" < (n + 1) // 2 THEN 1 ELSE 2 END AS trig FROM counted),
m1 AS (SELECT test_number, max(log_ms) AS m1 FROM split WHERE trig = 1 GROUP BY test_number)
SELECT s.test_number, s."partition", s."offset", s.product, s.log_ms
FROM split s JOIN m1 USING (test_number)
WHERE s.trig = 2 AND (s.log_ms - ((s.log_ms % 5000) + 5000) % 5000) + 5000 <= m1.m1 - 2000"""

WINDOW_MISMATCHES_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_WINDOW_CREDIT},
v AS (
  SELECT test_number, window_start, CAST(sum(total_count) AS BIGINT) AS output_number,
         CAST(sum(recount) AS BIGINT) AS purchases_number
  FROM wrecount GROUP BY test_number, window_start
)
SELECT v.test_number, r.job, r.fault, make_timestamp(v.window_start * 1000) AS timestamp,
       v.output_number, v.purchases_number, v.output_number - v.purchases_number AS gap
FROM v LEFT JOIN runs r USING (test_number) WHERE v.output_number <> v.purchases_number"""

REPLAYED_RESULTS_SQL = f"""WITH {_WINDOW_RESULTS}, {_BATCH_RESULTS}
SELECT 'structured-streaming' AS mode, test_number, product, window_start AS range_start,
       max(window_end) AS range_end, count(*) AS n_versions, min(out_ms) AS first_out_ms,
       max(out_ms) AS last_out_ms, min(total_count) <> max(total_count) AS counts_differ
FROM window_distinct GROUP BY test_number, product, window_start HAVING count(*) > 1
UNION ALL
SELECT 'streaming', test_number, product, min_offset, max_offset, count(*), min(out_ms), max(out_ms),
       min(total_count) <> max(total_count)
FROM batch_distinct GROUP BY test_number, product, min_offset, max_offset HAVING count(*) > 1"""

LOST_RESULTS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_BATCH_RESULTS},
ut AS (
  SELECT p.* FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM window_results r WHERE r.test_number = p.test_number
    AND r.product IS NOT DISTINCT FROM p.product AND r.window_start <= p.log_ms AND p.log_ms < r.window_end)
),
uo AS (
  SELECT p.* FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM batch_results r WHERE r.test_number = p.test_number
    AND r.product IS NOT DISTINCT FROM p.product AND r.min_offset <= p."offset" AND p."offset" <= r.max_offset)
)
SELECT 'structured-streaming' AS mode, test_number, product, {_FLOOR5} AS slot_start,
       count(*) AS n_records, CAST(sum(coalesce(number, 0)) AS BIGINT) AS n_units
FROM ut JOIN runs USING (test_number) WHERE runs.job = 'structured-streaming' GROUP BY ALL
UNION ALL
SELECT 'streaming', test_number, product, {_FLOOR10}, count(*), CAST(sum(coalesce(number, 0)) AS BIGINT)
FROM uo JOIN runs USING (test_number) WHERE runs.job = 'streaming' GROUP BY ALL"""

DECODE_ERRORS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM purchase_log
),
valid AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS v0 FROM rec),
obj AS (SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS j FROM valid),
reasons AS (
  SELECT test_number,
    CASE WHEN v IS NULL THEN 'null_value'
         WHEN length(v) = 0 THEN 'empty'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j, '$.product') IS DISTINCT FROM 'VARCHAR' THEN 'no_product'
         WHEN json_type(j, '$.number') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.number') IS NULL
              OR TRY_CAST(json_extract_string(j, '$.number') AS INTEGER) IS NULL THEN 'no_number'
         WHEN json_type(j, '$.userId') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.userId') IS NULL
              OR TRY_CAST(json_extract_string(j, '$.userId') AS INTEGER) IS NULL THEN 'no_user'
    END AS reason
  FROM obj
)
SELECT test_number, reason, count(*) AS n_records FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

LIMIT_PER_SECOND_SQL = f"""WITH {_PURCHASES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_number, (log_ms - ((log_ms % 1000) + 1000) % 1000)
                               ORDER BY log_ms, "partition", "offset") AS rk
  FROM purchases
)
SELECT test_number, "partition", "offset", user_id, product, number, created_ms, key, log_ms
FROM ranked LEFT JOIN runs USING (test_number)
WHERE runs.rows_per_second IS NULL OR rk <= runs.rows_per_second"""

OUTPUT_SHAPE_CHECK_SQL = f"""WITH {_WINDOW_RESULTS}, {_BATCH_RESULTS},
w AS (
  SELECT 'window_output_log' AS source, r.test_number, r."partition", r."offset", r.v AS value,
         runs.test_number IS NULL AS unknown_run, runs.job IS DISTINCT FROM 'structured-streaming' AS wrong_mode,
         NOT EXISTS (SELECT 1 FROM window_results k WHERE k.test_number = r.test_number
                     AND k."partition" = r."partition" AND k."offset" = r."offset") AS bad_shape
  FROM wraw r LEFT JOIN runs USING (test_number)
),
b AS (
  SELECT 'batch_output_log' AS source, r.test_number, r."partition", r."offset", r.v AS value,
         runs.test_number IS NULL, runs.job IS DISTINCT FROM 'streaming',
         NOT EXISTS (SELECT 1 FROM batch_results k WHERE k.test_number = r.test_number
                     AND k."partition" = r."partition" AND k."offset" = r."offset")
  FROM braw r LEFT JOIN runs USING (test_number)
),
a AS (SELECT * FROM w UNION ALL SELECT * FROM b)
SELECT source, test_number, "partition", "offset",
       CASE WHEN unknown_run THEN 'unknown_run' WHEN wrong_mode THEN 'wrong_mode' ELSE 'bad_shape' END AS reason,
       value
FROM a WHERE unknown_run OR wrong_mode OR bad_shape"""

PARTITION_LOAD_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number, "partition", "offset",
         CASE WHEN key IS NOT NULL THEN decode(key) END AS key, epoch_us("timestamp") // 1000 AS log_ms
  FROM purchase_log
),
per_part AS (
  SELECT test_number, "partition", count(*) AS n_records, count(DISTINCT coalesce(key, chr(0) || 'null')) AS n_keys
  FROM rec GROUP BY ALL
),
per_second AS (
  SELECT test_number, "partition", max(n) AS peak_per_second
  FROM (SELECT test_number, "partition", log_ms // 1000 AS s, count(*) AS n FROM rec GROUP BY ALL) GROUP BY ALL
)
SELECT p.test_number, p."partition", p.n_records,
       p.n_records / sum(p.n_records) OVER (PARTITION BY p.test_number) AS share,
       p.n_keys, s.peak_per_second
FROM per_part p JOIN per_second s USING (test_number, "partition")"""

WINDOW_COUNT_GAPS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS},
inp AS (
  SELECT test_number, product, {_FLOOR5} AS window_start, count(number) AS input_count
  FROM purchases WHERE test_number IN (SELECT test_number FROM window_distinct) GROUP BY ALL
),
rep AS (
  SELECT test_number, product, window_start, arg_min(total_count, out_ms) AS reported_count, count(*) AS n_versions
  FROM window_distinct GROUP BY ALL
),
j AS (
  SELECT coalesce(i.test_number, r.test_number) AS test_number,
         CASE WHEN i.test_number IS NOT NULL THEN i.product ELSE r.product END AS product,
         coalesce(i.window_start, r.window_start) AS window_start,
         coalesce(i.input_count, 0) AS input_count, r.reported_count, coalesce(r.n_versions, 0) AS n_versions
  FROM inp i FULL OUTER JOIN rep r
    ON i.test_number = r.test_number AND i.product IS NOT DISTINCT FROM r.product AND i.window_start = r.window_start
)
SELECT *, reported_count - input_count AS gap FROM j
WHERE reported_count IS NULL OR reported_count <> input_count"""

ENCODE_PURCHASES_SQL = f"""WITH {_PURCHASES}
SELECT test_number, "partition", "offset", product AS key,
       CAST(json_object('userId', user_id, 'product', product, 'number', number, 'timestamp', created_ms,
                        'sparkIngestionTime', NULL, 'kafkaIngestionTime', NULL, 'key', product) AS VARCHAR) AS value
FROM purchases"""

_WINDOW_TOTALS = f"""
wt AS (
  SELECT test_number, product, {_FLOOR5} AS window_start, {_FLOOR5} + 5000 AS window_end,
         count(number) AS total_count, CAST(sum(number) AS BIGINT) AS total_number, min(log_ms) AS min_log_ms
  FROM purchases GROUP BY ALL
)"""

STREAM_WINDOW_TOTALS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_TOTALS},
m AS (SELECT test_number, max(log_ms) AS m FROM purchases GROUP BY test_number)
SELECT wt.* FROM wt JOIN m USING (test_number) WHERE wt.window_end <= m.m - 2000"""

WINDOW_TOTALS_RESTART_SQL = f"""WITH {_PURCHASES},
r AS (SELECT min(test_number) AS test_number FROM runs WHERE job = 'structured-streaming'),
recs AS (SELECT p.* FROM purchases p JOIN r USING (test_number)),
counted AS (SELECT *, count(*) OVER (PARTITION BY test_number, "partition") AS n FROM recs),
split AS (SELECT *, CASE WHEN "offset" < (n + 1) // 2 THEN 1 ELSE 2 END AS trig FROM counted),
m1 AS (SELECT max(log_ms) AS m1 FROM split WHERE trig = 1),
kept AS (
  SELECT s.* FROM split s CROSS JOIN m1
  WHERE s.trig = 1 OR (s.log_ms - ((s.log_ms % 5000) + 5000) % 5000) + 5000 > m1.m1 - 2000
),
totals AS (
  SELECT test_number, product, {_FLOOR5} AS window_start, {_FLOOR5} + 5000 AS window_end,
         count(number) AS total_count, CAST(sum(number) AS BIGINT) AS total_number, min(log_ms) AS min_log_ms
  FROM kept GROUP BY 1, 2, 3, 4
)
SELECT * FROM totals WHERE window_end <= (SELECT max(log_ms) FROM recs) - 2000"""

BATCH_TOTALS_RESTART_SQL = BATCH_TOTALS_SQL

AUDIT_WINDOW_RUNS_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_WINDOW_CREDIT}
SELECT r.job, r.fault, w.test_number, make_timestamp(w.window_start * 1000) AS timestamp,
       CAST(sum(w.total_count) AS BIGINT) AS output_number, CAST(sum(w.recount) AS BIGINT) AS purchases_number
FROM wrecount w JOIN runs r USING (test_number)
WHERE r.job = 'structured-streaming'
GROUP BY r.job, r.fault, w.test_number, w.window_start"""

AUDIT_BATCH_RUNS_SQL = f"""WITH {_PURCHASES}, {_BATCH_RESULTS}, {_BATCH_CREDIT}
SELECT r.job, r.fault, b.test_number,
       to_timestamp((b.min_ingest_ms - ((b.min_ingest_ms % 1000) + 1000) % 1000) // 1000) AS timestamp,
       b.total_count AS output_number, b.recount AS purchases_number
FROM brecount b JOIN runs r USING (test_number)
WHERE r.job = 'streaming'"""

STORE_RUN_METRICS_SQL = f"""WITH {_WINDOW_RESULTS}, {_BATCH_RESULTS}, {_RATE_FLOOR}, {_RATE_ROUNDED},
tw AS ({_throughput('rated_w')}),
tb AS ({_throughput('rated_b')})
SELECT t.timestamp, t.throughput, r.job, r.fault, t.test_number
FROM tw t JOIN runs r USING (test_number) WHERE r.job = 'structured-streaming'
UNION ALL
SELECT t.timestamp, t.throughput, r.job, r.fault, t.test_number
FROM tb t JOIN runs r USING (test_number) WHERE r.job = 'streaming'"""

_RUN_SUMMARY = f"""
counts AS (SELECT test_number, count(*) AS n_records FROM purchases GROUP BY test_number),
w_res AS (SELECT test_number, count(*) AS n_results, sum(copies - 1) AS n_copies FROM window_distinct GROUP BY ALL),
b_res AS (SELECT test_number, count(*) AS n_results, sum(copies - 1) AS n_copies FROM batch_distinct GROUP BY ALL),
w_rep AS (
  SELECT test_number, sum(n - 1) AS n_replays
  FROM (SELECT test_number, count(*) AS n FROM window_distinct GROUP BY test_number, product, window_start HAVING count(*) > 1)
  GROUP BY ALL
),
b_rep AS (
  SELECT test_number, sum(n - 1) AS n_replays
  FROM (SELECT test_number, count(*) AS n FROM batch_distinct
        GROUP BY test_number, product, min_offset, max_offset HAVING count(*) > 1)
  GROUP BY ALL
),
w_unc AS (
  SELECT p.test_number, count(*) AS n_uncovered FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM window_results r WHERE r.test_number = p.test_number
    AND r.product IS NOT DISTINCT FROM p.product AND r.window_start <= p.log_ms AND p.log_ms < r.window_end)
  GROUP BY ALL
),
b_unc AS (
  SELECT p.test_number, count(*) AS n_uncovered FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM batch_results r WHERE r.test_number = p.test_number
    AND r.product IS NOT DISTINCT FROM p.product AND r.min_offset <= p."offset" AND p."offset" <= r.max_offset)
  GROUP BY ALL
),
w_mis AS (
  SELECT test_number, count(*) AS n_mismatched FROM (
    SELECT test_number, window_start, sum(total_count) AS o, sum(recount) AS p FROM wrecount GROUP BY ALL
  ) WHERE o <> p GROUP BY ALL
),
b_mis AS (SELECT test_number, count(*) AS n_mismatched FROM brecount WHERE total_count <> recount GROUP BY ALL),
w_lat AS (SELECT test_number, max(out_ms - min_log_ms) AS max_latency FROM window_distinct GROUP BY ALL),
b_lat AS (SELECT test_number, max(out_ms - min_log_ms) AS max_latency FROM batch_distinct GROUP BY ALL),
summary AS (
  SELECT r.test_number, r.job, r.fault,
    CAST(coalesce(c.n_records, 0) AS BIGINT) AS n_records,
    CAST(coalesce(CASE r.job WHEN 'structured-streaming' THEN wr.n_results WHEN 'streaming' THEN br.n_results END, 0) AS BIGINT) AS n_results,
    CAST(coalesce(CASE r.job WHEN 'structured-streaming' THEN wr.n_copies WHEN 'streaming' THEN br.n_copies END, 0) AS BIGINT) AS n_copies,
    CAST(coalesce(CASE r.job WHEN 'structured-streaming' THEN wp.n_replays WHEN 'streaming' THEN bp.n_replays END, 0) AS BIGINT) AS n_replays,
    CAST(coalesce(CASE r.job WHEN 'structured-streaming' THEN wu.n_uncovered WHEN 'streaming' THEN bu.n_uncovered END, 0) AS BIGINT) AS n_uncovered,
    CAST(coalesce(CASE r.job WHEN 'structured-streaming' THEN wm.n_mismatched WHEN 'streaming' THEN bm.n_mismatched END, 0) AS BIGINT) AS n_mismatched,
    CASE r.job WHEN 'structured-streaming' THEN wl.max_latency WHEN 'streaming' THEN bl.max_latency END AS max_latency
  FROM runs r
  LEFT JOIN counts c USING (test_number)
  LEFT JOIN w_res wr USING (test_number) LEFT JOIN b_res br USING (test_number)
  LEFT JOIN w_rep wp USING (test_number) LEFT JOIN b_rep bp USING (test_number)
  LEFT JOIN w_unc wu USING (test_number) LEFT JOIN b_unc bu USING (test_number)
  LEFT JOIN w_mis wm USING (test_number) LEFT JOIN b_mis bm USING (test_number)
  LEFT JOIN w_lat wl USING (test_number) LEFT JOIN b_lat bl USING (test_number)
)"""

RUN_SUMMARY_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_BATCH_RESULTS}, {_WINDOW_CREDIT}, {_BATCH_CREDIT},
{_RUN_SUMMARY}
SELECT * FROM summary"""

FAULT_COMPARISON_SQL = f"""WITH {_PURCHASES}, {_WINDOW_RESULTS}, {_BATCH_RESULTS}, {_WINDOW_CREDIT}, {_BATCH_CREDIT},
{_RUN_SUMMARY}
SELECT job, fault, count(*) AS n_runs, CAST(sum(n_records) AS BIGINT) AS n_records,
       CAST(sum(n_uncovered) AS BIGINT) AS n_uncovered, CAST(sum(n_replays) AS BIGINT) AS n_replays,
       CAST(sum(n_copies) AS BIGINT) AS n_copies, CAST(sum(n_mismatched) AS BIGINT) AS n_mismatched,
       CASE WHEN sum(n_records) > 0 THEN sum(n_uncovered) / sum(n_records) END AS uncovered_share,
       max(max_latency) AS max_latency
FROM summary GROUP BY job, fault"""


def _iso(ms: str) -> str:
    return f"""'"' || strftime(make_timestamp({ms} * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"'"""


ENCODE_WINDOW_RESULTS_SQL = f"""WITH {_WINDOW_RESULTS}
SELECT test_number, product AS key,
       '{{"totalCount":' || total_count
       || CASE WHEN total_number IS NULL THEN '' ELSE ',"totalNumber":' || total_number END
       || ',"windowStart":' || {_iso('window_start')}
       || ',"windowEnd":' || {_iso('window_end')}
       || CASE WHEN product IS NULL THEN '' ELSE ',"product":' || to_json(product) END
       || ',"minimumSparkIngestionTimestamp":' || {_iso('min_ingest_ms')}
       || ',"minimumKafkaIngestionTimestamp":' || {_iso('min_log_ms')}
       || ',"endOfProcessingTimestamp":' || {_iso('end_ms')} || '}}' AS value,
       out_ms
FROM window_distinct"""

INGEST_PURCHASE_LOG_SQL = f"""WITH {_PURCHASES},
vals AS (
  SELECT DISTINCT ON (test_number, "partition", "offset") test_number, "partition", "offset", key AS k, value AS v
  FROM purchase_log
),
firsts AS (
  SELECT test_number, "partition", "offset",
         min("offset") OVER (PARTITION BY test_number, "partition", k, v) AS first_offset
  FROM vals
)
SELECT p.*, f.first_offset < p."offset" AS is_retry
FROM purchases p JOIN firsts f USING (test_number, "partition", "offset")
WHERE p.product IS NOT NULL AND p.number IS NOT NULL"""

ENCODE_BATCH_RESULTS_SQL = f"""WITH {_BATCH_RESULTS}
SELECT test_number, product AS key,
       '{{"product":' || coalesce(to_json(product), 'null') || ',"totalCount":' || total_count || ',"totalNumber":' || total_number
       || ',"minWindowKafkaTime":' || min_log_ms || ',"maxWindowKafkaTime":' || max_log_ms
       || ',"minWindowSparkTime":' || min_ingest_ms || ',"maxWindowSparkTime":' || max_ingest_ms
       || ',"minWindowOffset":' || min_offset || ',"maxWindowOffset":' || max_offset
       || ',"endOfProcessingTimestamp":' || end_ms || '}}' AS value,
       out_ms
FROM batch_distinct"""
