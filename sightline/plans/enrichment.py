"""Queries that name detections' locations from the snapshot and report by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import counts, enrich, mapping, ranking
from sightline.plans.common import detections, locations

TOP_N = 3

# The snapshot's current rows, as DuckDB SQL shared by the reference queries below.
LATEST_LOCATIONS_CTE = """
latest AS (
  SELECT geographical_location_oid, geographical_location FROM locations
  WHERE geographical_location_oid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY seq DESC) = 1)
"""

ENRICHED_CTE = LATEST_LOCATIONS_CTE + """,
enriched AS (
  SELECT d.*, l.geographical_location FROM detections d
  LEFT JOIN latest l ON d.geographical_location_oid = l.geographical_location_oid)
"""


def last_value_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One current name per location id, the largest-seq row winning."""
    return enrich.last_value_per_key(locations(spark, root))


LAST_VALUE_PER_KEY_SQL = "WITH " + LATEST_LOCATIONS_CTE + "SELECT * FROM latest"


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Every detection with its location's current name; no row added or lost."""
    return enrich.enrich(detections(spark, root), locations(spark, root))


LOOKUP_JOIN_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM enriched"


def lookup_column(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment as a per-row lookup in a small id -> name dictionary."""
    latest = enrich.last_value_per_key(locations(spark, root))
    return enrich.lookup_column(detections(spark, root), latest)


LOOKUP_COLUMN_SQL = LOOKUP_JOIN_SQL


def item_counts_by_location_name(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (current location name, item label)."""
    return counts.location_item_counts(detections(spark, root), locations(spark, root))


ITEM_COUNTS_BY_LOCATION_NAME_SQL = "WITH " + ENRICHED_CTE + """
SELECT geographical_location, item_name, count(*) AS count FROM enriched GROUP BY ALL
"""


def top_items_per_location_name(spark: SparkSession, root: str) -> DataFrame:
    """The three most detected labels at each current location name."""
    pairs = counts.location_item_counts(detections(spark, root), locations(spark, root))
    top = ranking.top_per_group(pairs, "geographical_location", TOP_N, "count", "item_name")
    return top.select("geographical_location", "item_name", "count", "rank")


TOP_ITEMS_PER_LOCATION_NAME_SQL = "WITH " + ENRICHED_CTE + """
SELECT geographical_location, item_name, count, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT geographical_location, item_name, count(*) AS count,
         row_number() OVER (PARTITION BY geographical_location ORDER BY count(*) DESC, item_name) AS rnk
  FROM enriched GROUP BY geographical_location, item_name)
WHERE rnk <= 3
"""


def item_location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (name, item), subtotals per name and a grand total."""
    return counts.item_location_rollup(detections(spark, root), locations(spark, root))


ITEM_LOCATION_ROLLUP_SQL = "WITH " + ENRICHED_CTE + """
SELECT CAST(CASE grouping(geographical_location, item_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       geographical_location, item_name, count(*) AS count
FROM enriched GROUP BY ROLLUP (geographical_location, item_name)
"""


def location_item_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per current location name, one count column per item label."""
    return counts.location_item_pivot(detections(spark, root), locations(spark, root))


def item_share_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Each item's rows and share of its location id's rows."""
    return counts.item_share_by_location(detections(spark, root))


ITEM_SHARE_BY_LOCATION_SQL = """
SELECT geographical_location_oid, item_name, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY geographical_location_oid) AS share
FROM detections GROUP BY geographical_location_oid, item_name
"""


def normalized_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label after folding case, outer and inner white space and Unicode form."""
    return counts.normalized_item_counts(detections(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent labels with estimated counts, in bounded memory."""
    return counts.approx_top_items(detections(spark, root), TOP_N)


def unmapped_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location ids reported by detections but unknown to the snapshot, with their volume."""
    return mapping.unmapped_locations(detections(spark, root), locations(spark, root))


UNMAPPED_LOCATIONS_SQL = """
SELECT geographical_location_oid, count(*) AS detections, count(DISTINCT video_camera_oid) AS cameras
FROM detections d
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.geographical_location_oid = d.geographical_location_oid)
GROUP BY geographical_location_oid
"""


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Location ids whose snapshot rows disagree on the name."""
    return mapping.lookup_key_conflicts(locations(spark, root))


LOOKUP_KEY_CONFLICTS_SQL = """
SELECT geographical_location_oid, count(*) AS snapshot_rows,
       count(DISTINCT geographical_location) AS distinct_names,
       arg_max(geographical_location, seq) AS current_name
FROM locations GROUP BY geographical_location_oid
HAVING count(DISTINCT geographical_location) > 1
"""
