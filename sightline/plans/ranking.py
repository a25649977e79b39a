"""Queries that count detections and rank the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import counts, ranking
from sightline.plans.common import detections

TOP_N = 3


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact item label."""
    return ranking.count_by_key(detections(spark, root), "item_name")


COUNT_BY_KEY_SQL = """
SELECT item_name, count(*) AS count FROM detections GROUP BY item_name
"""


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most detected item labels over the whole table."""
    return ranking.top_items(detections(spark, root), TOP_N)


TOP_ITEMS_SQL = """
SELECT item_name, count(*) AS count FROM detections GROUP BY item_name
ORDER BY count DESC, item_name ASC NULLS LAST LIMIT 3
"""


def top_items_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Labels whose count is among the three highest count values, ties kept."""
    return ranking.top_with_ties(ranking.count_by_key(detections(spark, root)), TOP_N)


TOP_ITEMS_WITH_TIES_SQL = """
SELECT item_name, count, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT item_name, count(*) AS count, dense_rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM detections GROUP BY item_name)
WHERE rnk <= 3
"""


def sort_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Every location id by rows, largest first, with its 0-based position."""
    c = ranking.count_by_key(detections(spark, root), "geographical_location_oid")
    return ranking.with_position(c, "count", "geographical_location_oid")


SORT_BY_COUNT_SQL = """
SELECT geographical_location_oid, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid ASC NULLS LAST) - 1 AS position
FROM detections GROUP BY geographical_location_oid
"""


def with_position(spark: SparkSession, root: str) -> DataFrame:
    """Every camera by rows, busiest first, numbered 0, 1, 2, ... without ties."""
    c = ranking.count_by_key(detections(spark, root), "video_camera_oid")
    return ranking.with_position(c, "count", "video_camera_oid")


WITH_POSITION_SQL = """
SELECT video_camera_oid, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, video_camera_oid ASC NULLS LAST) - 1 AS position
FROM detections GROUP BY video_camera_oid
"""


def filter_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The cameras at positions below three in the busiest-camera order."""
    c = ranking.count_by_key(detections(spark, root), "video_camera_oid")
    return ranking.filter_by_position(c, TOP_N, "count", "video_camera_oid").drop("position")


FILTER_BY_POSITION_SQL = """
SELECT video_camera_oid, count(*) AS count FROM detections GROUP BY video_camera_oid
ORDER BY count DESC, video_camera_oid ASC NULLS LAST LIMIT 3
"""


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of detections rows."""
    return detections(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM detections"


def top_locations_per_item(spark: SparkSession, root: str) -> DataFrame:
    """For each label, the three location ids where it is detected most."""
    pairs = ranking.count_by_key(detections(spark, root), ["item_name", "geographical_location_oid"])
    top = ranking.top_per_group(pairs, "item_name", TOP_N, "count", "geographical_location_oid")
    return top.select("item_name", "rank", "geographical_location_oid", "count")


TOP_LOCATIONS_PER_ITEM_SQL = """
SELECT item_name, CAST(rnk AS INTEGER) AS rank, geographical_location_oid, count FROM (
  SELECT item_name, geographical_location_oid, count(*) AS count,
         row_number() OVER (PARTITION BY item_name ORDER BY count(*) DESC, geographical_location_oid) AS rnk
  FROM detections GROUP BY item_name, geographical_location_oid)
WHERE rnk <= 3
"""


def location_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Every location id with rows, share of all rows and 1-based rank."""
    return counts.location_skew_report(detections(spark, root))


LOCATION_SKEW_REPORT_SQL = """
SELECT geographical_location_oid, count(*) AS detections,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid) AS rank
FROM detections GROUP BY geographical_location_oid
"""
