"""Queries about cameras, locations and repeated uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import activity
from sightline.plans.common import detections

# The expected reporting span: 2026-09-01 00:00:00 UTC inclusive to 2026-10-01 00:00:00 UTC exclusive.
SPAN_START = 1788220800
SPAN_END = 1790812800


def camera_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per camera, split by silences over thirty minutes."""
    return activity.camera_sessions(detections(spark, root), 1800)


CAMERA_SESSIONS_SQL = """
WITH c AS (SELECT video_camera_oid, CAST(timestamp_detected AS BIGINT) AS ts, count(*) AS n FROM detections GROUP BY ALL),
t AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY video_camera_oid ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS new FROM c),
s AS (SELECT *, sum(new) OVER (PARTITION BY video_camera_oid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT video_camera_oid, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end,
       CAST(sum(n) AS BIGINT) AS detections
FROM s GROUP BY video_camera_oid, sid
"""


def camera_silence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences over six hours between a camera's consecutive detections."""
    return activity.camera_silence_gaps(detections(spark, root), 21600)


CAMERA_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT video_camera_oid, CAST(timestamp_detected AS BIGINT) AS ts FROM detections),
p AS (SELECT video_camera_oid, lag(ts) OVER (PARTITION BY video_camera_oid ORDER BY ts) AS prev, ts FROM t)
SELECT video_camera_oid, to_timestamp(prev) AS gap_start, to_timestamp(ts) AS gap_end, ts - prev AS gap_seconds
FROM p WHERE ts - prev > 21600
"""


def camera_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per camera: rows, distinct items and locations, first and last detection."""
    return activity.camera_activity_summary(detections(spark, root))


CAMERA_ACTIVITY_SUMMARY_SQL = """
SELECT video_camera_oid, count(*) AS detections, count(DISTINCT item_name) AS items,
       count(DISTINCT geographical_location_oid) AS locations,
       to_timestamp(min(timestamp_detected)) AS first_seen, to_timestamp(max(timestamp_detected)) AS last_seen
FROM detections GROUP BY video_camera_oid
"""


def cameras_multiple_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cameras that report more than one location id, with the id they report most."""
    return activity.cameras_multiple_locations(detections(spark, root))


CAMERAS_MULTIPLE_LOCATIONS_SQL = """
WITH p AS (SELECT video_camera_oid, geographical_location_oid, count(*) AS n FROM detections GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY video_camera_oid ORDER BY n DESC, geographical_location_oid) AS rn,
             count(*) OVER (PARTITION BY video_camera_oid) AS locs,
             sum(n) OVER (PARTITION BY video_camera_oid) AS total FROM p)
SELECT video_camera_oid, locs AS locations, geographical_location_oid AS main_location,
       CAST(n AS DOUBLE) / total AS main_share
FROM r WHERE rn = 1 AND locs >= 2
"""


def camera_location_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per camera that reports several location ids: each id's first and last detection and rows."""
    return activity.camera_location_spans(detections(spark, root))


CAMERA_LOCATION_SPANS_SQL = """
WITH p AS (SELECT video_camera_oid, geographical_location_oid, min(timestamp_detected) AS f,
                  max(timestamp_detected) AS l, count(*) AS n
           FROM detections GROUP BY ALL)
SELECT video_camera_oid, geographical_location_oid, to_timestamp(f) AS first_seen, to_timestamp(l) AS last_seen,
       n AS rows
FROM p QUALIFY count(*) OVER (PARTITION BY video_camera_oid) >= 2
"""


def camera_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Each camera's consecutive runs of one location id, to tell moved from misconfigured cameras."""
    return activity.camera_location_runs(detections(spark, root))


CAMERA_RELOCATIONS_SQL = """
WITH p AS (SELECT video_camera_oid AS c, timestamp_detected AS t, geographical_location_oid AS k, count(*) AS n
           FROM detections GROUP BY ALL),
f AS (SELECT *, CASE WHEN k IS NOT DISTINCT FROM lag(k) OVER (PARTITION BY c ORDER BY t, k NULLS FIRST)
                     THEN 0 ELSE 1 END AS nw FROM p),
g AS (SELECT *, sum(nw) OVER (PARTITION BY c ORDER BY t, k NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT c AS video_camera_oid, k AS geographical_location_oid, to_timestamp(min(t)) AS run_start,
       to_timestamp(max(t)) AS run_end, sum(n) AS rows
FROM g GROUP BY c, run, k
"""


def distinct_cameras_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct cameras and rows per location id."""
    return activity.distinct_cameras_per_location(detections(spark, root))


DISTINCT_CAMERAS_PER_LOCATION_SQL = """
SELECT geographical_location_oid, count(DISTINCT video_camera_oid) AS cameras, count(*) AS detections
FROM detections GROUP BY geographical_location_oid
"""


def approx_distinct_cameras_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cameras per location id, fixed memory per location."""
    return activity.approx_distinct_cameras_per_location(detections(spark, root))


def duplicate_detections(spark: SparkSession, root: str) -> DataFrame:
    """Rows uploaded more than once, with their number of copies."""
    return activity.duplicate_detections(detections(spark, root))


DUPLICATE_DETECTIONS_SQL = """
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       count(*) AS copies
FROM detections GROUP BY ALL HAVING count(*) >= 2
"""


def dedupe_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections with re-sent copies removed."""
    return activity.dedupe_detections(detections(spark, root))


DEDUPE_DETECTIONS_SQL = "SELECT DISTINCT * FROM detections"


def out_of_range_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose detection time lies outside the expected reporting span."""
    return activity.out_of_range_timestamps(detections(spark, root), SPAN_START, SPAN_END)


OUT_OF_RANGE_TIMESTAMPS_SQL = """
SELECT * FROM detections WHERE timestamp_detected < 1788220800 OR timestamp_detected >= 1790812800
"""
