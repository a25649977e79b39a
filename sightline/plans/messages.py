"""Queries over broker records and their comparison with the uploaded detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.time import epoch_to_utc_date
from sightline.operators import compare, messages
from sightline.plans.common import camera_messages, detections
from sightline.schemas import DETECTION_COLUMNS
from sightline.sources.parquet import parquet_overwrite, scratch_dir
from sightline.sources.tables import table_path

# Valid detection payloads in DuckDB: each field present with the right JSON kind and range.
VALID_MESSAGES_CTE = """
m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) *,
             CASE WHEN json_valid(payload) THEN payload END AS j
      FROM camera_messages),
v AS (
  SELECT topic, msg_partition, msg_offset, msg_ts,
         TRY_CAST(j->>'$.geographical_location_oid' AS BIGINT) AS geographical_location_oid,
         TRY_CAST(j->>'$.video_camera_oid' AS INTEGER) AS video_camera_oid,
         TRY_CAST(j->>'$.detection_oid' AS INTEGER) AS detection_oid,
         j->>'$.item_name' AS item_name,
         TRY_CAST(j->>'$.timestamp_detected' AS INTEGER) AS timestamp_detected
  FROM m
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.geographical_location_oid') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.geographical_location_oid' AS BIGINT) IS NOT NULL
    AND json_type(j, '$.video_camera_oid') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.video_camera_oid' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.detection_oid') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.detection_oid' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.timestamp_detected') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.timestamp_detected' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.item_name') = 'VARCHAR')
"""


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return detections(spark, root), messages.valid_detection_rows(camera_messages(spark, root))


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detections rows never delivered as a valid broker message."""
    a, b = _sides(spark, root)
    return compare.except_distinct(a, b)


EXCEPT_DISTINCT_SQL = "WITH " + VALID_MESSAGES_CTE + """
SELECT * FROM detections EXCEPT
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM v
"""


def subtract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detections rows, repeats kept, with no equal valid broker message."""
    a, b = _sides(spark, root)
    return compare.subtract_rows(a, b)


SUBTRACT_ROWS_SQL = "WITH " + VALID_MESSAGES_CTE + """
SELECT * FROM detections d WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.geographical_location_oid IS NOT DISTINCT FROM d.geographical_location_oid
    AND v.video_camera_oid IS NOT DISTINCT FROM d.video_camera_oid
    AND v.detection_oid IS NOT DISTINCT FROM d.detection_oid
    AND v.item_name IS NOT DISTINCT FROM d.item_name
    AND v.timestamp_detected IS NOT DISTINCT FROM d.timestamp_detected)
"""


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose number of copies differs between uploads and distinct valid messages."""
    a = detections(spark, root)
    b = messages.valid_detections(camera_messages(spark, root))
    return compare.reconcile(a, b)


RECONCILE_SQL = "WITH " + VALID_MESSAGES_CTE + """,
u AS (
  SELECT *, 1 AS a, 0 AS b FROM detections
  UNION ALL
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected, 0, 1 FROM v)
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       CAST(sum(a) AS BIGINT) AS count_a, CAST(sum(b) AS BIGINT) AS count_b
FROM u GROUP BY ALL HAVING sum(a) <> sum(b)
"""


def symmetric_difference_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows on exactly one side of uploads versus valid messages."""
    a, b = _sides(spark, root)
    return compare.symmetric_difference_count(a, b)


SYMMETRIC_DIFFERENCE_COUNT_SQL = "WITH " + VALID_MESSAGES_CTE + """,
b AS (SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM v)
SELECT (SELECT count(*) FROM (SELECT * FROM detections EXCEPT SELECT * FROM b))
     + (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM detections)) AS diff_count
"""


QUARANTINE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, payload string, reason string"


def quarantine_camera_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every broker message whose payload is not a valid detection, with a reason.

    The messages are written to their own Parquet table (a fresh folder under
    the checkpoint directory) and the table is read back.
    """
    out = f"{scratch_dir(spark)}/quarantine"
    source = table_path(root, "camera_messages")
    parquet_overwrite(messages.quarantine_messages(camera_messages(spark, root)), out, [source])
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


def message_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per broker partition: offset range, distinct messages and missing offsets."""
    return messages.message_offset_gaps(camera_messages(spark, root))


MESSAGE_OFFSET_GAPS_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM camera_messages GROUP BY topic, msg_partition
"""


def message_arrival_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: valid messages and approximate median and tail arrival delays."""
    return messages.arrival_delay_percentiles(camera_messages(spark, root))


def ingest_completeness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per detection day: distinct uploaded rows, distinct valid messages and matches.

    Both sides are made distinct and tagged, then grouped once on the five
    columns; a tuple on both sides is a match.
    """
    a = detections(spark, root).select(*DETECTION_COLUMNS)
    b = messages.valid_detection_rows(camera_messages(spark, root))
    tagged = a.select("*", F.lit(True).alias("in_a"), F.lit(False).alias("in_b")).unionByName(
        b.select("*", F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    )
    per_row = tagged.groupBy(*DETECTION_COLUMNS).agg(F.max("in_a").alias("a"), F.max("in_b").alias("b"))
    return per_row.groupBy(epoch_to_utc_date("timestamp_detected").alias("detection_date")).agg(
        F.count_if("a").cast("bigint").alias("batch_rows"),
        F.count_if("b").cast("bigint").alias("stream_rows"),
        F.count_if(F.col("a") & F.col("b")).cast("bigint").alias("matched"),
    )


INGEST_COMPLETENESS_BY_DAY_SQL = "WITH " + VALID_MESSAGES_CTE + """,
ad AS (SELECT DISTINCT * FROM detections),
bd AS (SELECT DISTINCT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM v),
u AS (SELECT *, 1 AS a, 0 AS b FROM ad UNION ALL SELECT *, 0, 1 FROM bd),
r AS (SELECT timestamp_detected, max(a) AS a, max(b) AS b FROM u GROUP BY geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected)
SELECT DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400) AS INTEGER) AS detection_date,
       CAST(sum(a) AS BIGINT) AS batch_rows, CAST(sum(b) AS BIGINT) AS stream_rows, CAST(sum(a * b) AS BIGINT) AS matched
FROM r GROUP BY 1
"""


def broker_retry_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: broker records, messages, replays, valid messages, distinct detections, retries."""
    return messages.delivery_by_day(camera_messages(spark, root))


BROKER_RETRY_RATE_BY_DAY_SQL = "WITH " + VALID_MESSAGES_CTE + """,
raw AS (
  SELECT CAST(msg_ts AS DATE) AS arrival_date, count(*) AS rows,
         count(DISTINCT (topic, msg_partition, msg_offset)) AS messages
  FROM camera_messages GROUP BY 1),
val AS (
  SELECT CAST(msg_ts AS DATE) AS arrival_date, count(*) AS valid_messages,
         count(DISTINCT (geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected))
           AS distinct_detections
  FROM v GROUP BY 1)
SELECT raw.arrival_date, rows, messages, rows - messages AS replays,
       coalesce(valid_messages, 0) AS valid_messages, coalesce(distinct_detections, 0) AS distinct_detections,
       coalesce(valid_messages, 0) - coalesce(distinct_detections, 0) AS retries,
       CASE WHEN valid_messages > 0 THEN (valid_messages - distinct_detections) / valid_messages END AS retry_share
FROM raw LEFT JOIN val USING (arrival_date)
"""
