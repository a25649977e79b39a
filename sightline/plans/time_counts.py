"""Queries that bucket detections by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.time import epoch_to_timestamp
from sightline.operators import counts
from sightline.plans.common import detections


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Location id and label of each detection, with its time as a timestamp."""
    d = detections(spark, root)
    return d.select("geographical_location_oid", "item_name", epoch_to_timestamp("timestamp_detected").alias("detected_at"))


PROJECT_COLUMNS_SQL = """
SELECT geographical_location_oid, item_name, to_timestamp(timestamp_detected) AS detected_at FROM detections
"""


def hourly_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC hour and item label."""
    return counts.hourly_item_counts(detections(spark, root))


HOURLY_ITEM_COUNTS_SQL = """
SELECT to_timestamp(CAST(timestamp_detected AS BIGINT) - (CAST(timestamp_detected AS BIGINT) % 3600 + 3600) % 3600) AS hour,
       item_name, count(*) AS count
FROM detections GROUP BY ALL
"""


def daily_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct cameras per UTC day and location id."""
    return counts.daily_location_counts(detections(spark, root))


DAILY_LOCATION_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400) AS INTEGER) AS detection_date,
       geographical_location_oid, count(*) AS detections, count(DISTINCT video_camera_oid) AS cameras
FROM detections GROUP BY ALL
"""


def rolling_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per item in 24-hour windows starting at every UTC hour."""
    return counts.rolling_item_counts(detections(spark, root), 24)


ROLLING_ITEM_COUNTS_SQL = """
WITH h AS (
  SELECT CAST(timestamp_detected AS BIGINT) - (CAST(timestamp_detected AS BIGINT) % 3600 + 3600) % 3600 AS h,
         item_name, count(*) AS n
  FROM detections GROUP BY ALL),
w AS (SELECT h - k * 3600 AS ws, item_name, n FROM h, range(0, 24) AS r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 86400) AS window_end, item_name, CAST(sum(n) AS BIGINT) AS count
FROM w GROUP BY ws, item_name
"""
