"""Queries about late uploads, silent cameras and unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import health, uploads
from sightline.plans.activity import SPAN_END, SPAN_START
from sightline.plans.common import camera_messages, detection_uploads, detections

# Heartbeats in DuckDB, `j` being valid JSON or NULL: an object of type "heartbeat" with an integer camera id in range.
IS_HEARTBEAT = """
    json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'heartbeat'
    AND json_type(j, '$.video_camera_oid') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.video_camera_oid' AS INTEGER) IS NOT NULL"""
HEARTBEAT_FIELDS = """
    CAST(j->>'$.video_camera_oid' AS INTEGER) AS video_camera_oid,
    CASE WHEN json_type(j, '$.fw') = 'VARCHAR' THEN j->>'$.fw' END AS firmware"""


def late_uploads_per_camera(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, detections uploaded out of time order, to size reprocessing windows."""
    return uploads.late_uploads_per_camera(detection_uploads(spark, root), SPAN_START, SPAN_END)


LATE_UPLOADS_PER_CAMERA_SQL = f"""
WITH r AS (
  SELECT video_camera_oid, timestamp_detected AS t,
         max(timestamp_detected) OVER (PARTITION BY video_camera_oid ORDER BY upload_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM detection_uploads WHERE timestamp_detected >= {SPAN_START} AND timestamp_detected < {SPAN_END})
SELECT video_camera_oid, count(*) AS late_uploads, CAST(max(newest - t) AS BIGINT) AS max_lateness_seconds
FROM r WHERE newest > t GROUP BY video_camera_oid
"""


def heartbeat_outages(spark: SparkSession, root: str) -> DataFrame:
    """Cameras without a heartbeat for over six hours, and whether they still detected something."""
    return health.heartbeat_outages(camera_messages(spark, root), detections(spark, root))


HEARTBEAT_OUTAGES_SQL = f"""
WITH m AS (SELECT msg_ts, CASE WHEN json_valid(payload) THEN payload END AS j FROM camera_messages),
beats AS (SELECT DISTINCT video_camera_oid, msg_ts FROM (SELECT {HEARTBEAT_FIELDS}, msg_ts FROM m WHERE {IS_HEARTBEAT})),
s AS (
  SELECT video_camera_oid, msg_ts AS a, lead(msg_ts) OVER (PARTITION BY video_camera_oid ORDER BY msg_ts) AS b,
         (SELECT max(msg_ts) FROM camera_messages) AS newest
  FROM beats),
gaps AS (SELECT video_camera_oid, a, b, coalesce(b, newest) AS e FROM s WHERE coalesce(b, newest) - a > INTERVAL 6 HOUR)
SELECT g.video_camera_oid, g.a AS silence_start, g.b AS silence_end, count(d.timestamp_detected) AS detections,
       max(make_timestamp(CAST(d.timestamp_detected AS BIGINT) * 1000000)) AS last_detection
FROM gaps g LEFT JOIN detections d
  ON d.video_camera_oid = g.video_camera_oid
 AND CAST(d.timestamp_detected AS BIGINT) * 1000000 > epoch_us(g.a) AND CAST(d.timestamp_detected AS BIGINT) * 1000000 < epoch_us(g.e)
GROUP BY ALL
"""


def unusual_location_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with far more or fewer detections at a location than is normal for that hour of the week."""
    return health.unusual_location_hours(detections(spark, root), SPAN_START, SPAN_END)


UNUSUAL_LOCATION_HOURS_SQL = f"""
WITH c AS (
  SELECT geographical_location_oid AS k, (timestamp_detected - {SPAN_START}) // 3600 AS h, count(*) AS n
  FROM detections WHERE timestamp_detected >= {SPAN_START} AND timestamp_detected < {SPAN_END} GROUP BY ALL),
f AS (
  SELECT i.k, h.h, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT k FROM c) i CROSS JOIN (SELECT range AS h FROM range(({SPAN_END} - {SPAN_START}) // 3600)) h
  LEFT JOIN c ON c.k = i.k AND c.h = h.h),
m AS (SELECT *, median(n) OVER (PARTITION BY k, h % 168) AS normal FROM f),
d AS (SELECT *, median(abs(n - normal)) OVER (PARTITION BY k, h % 168) AS distance FROM m),
s AS (SELECT *, greatest(distance, sqrt(normal), 1.0) AS spread FROM d)
SELECT k AS geographical_location_oid, to_timestamp({SPAN_START} + h * 3600) AS hour, n AS detections, normal, spread
FROM s WHERE abs(n - normal) > 5 * spread
"""
