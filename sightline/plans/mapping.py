"""Queries over the location snapshot and the mapping updater's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import enrich, mapping
from sightline.plans.common import detections, location_changes, locations
from sightline.sources.parquet import stage

# Snapshot's current rows, then the last distinct change per id, as DuckDB SQL.
CURRENT_MAPPING_CTE = """
latest AS (
  SELECT geographical_location_oid, geographical_location FROM locations
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY seq DESC) = 1),
changes AS (SELECT DISTINCT * FROM location_changes),
last_change AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY change_lsn DESC) = 1),
after AS (
  SELECT coalesce(l.geographical_location_oid, c.geographical_location_oid) AS geographical_location_oid,
         CASE WHEN c.op IS NULL THEN l.geographical_location ELSE c.geographical_location END AS geographical_location
  FROM latest l FULL OUTER JOIN last_change c USING (geographical_location_oid)
  WHERE c.op IS NULL OR c.op <> 'delete')
"""


def location_mapping_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The id -> name mapping after the change feed is applied to the snapshot, written as a table and read back."""
    return stage(mapping.location_mapping_upsert(locations(spark, root), location_changes(spark, root)))


LOCATION_MAPPING_UPSERT_SQL = "WITH " + CURRENT_MAPPING_CTE + "SELECT * FROM after"


def mapping_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids the change feed added, removed or renamed relative to the snapshot."""
    return mapping.mapping_diff(locations(spark, root), location_changes(spark, root))


MAPPING_DIFF_SQL = "WITH " + CURRENT_MAPPING_CTE + """
SELECT coalesce(b.geographical_location_oid, a.geographical_location_oid) AS geographical_location_oid,
       CASE WHEN b.geographical_location_oid IS NULL THEN 'added'
            WHEN a.geographical_location_oid IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       b.geographical_location AS old_name, a.geographical_location AS new_name
FROM latest b FULL OUTER JOIN after a USING (geographical_location_oid)
WHERE b.geographical_location_oid IS NULL OR a.geographical_location_oid IS NULL
   OR b.geographical_location IS DISTINCT FROM a.geographical_location
"""


def location_mapping_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every location's name as a validity interval."""
    return mapping.location_mapping_history(locations(spark, root), location_changes(spark, root))


LOCATION_MAPPING_HISTORY_SQL = """
WITH latest AS (
  SELECT geographical_location_oid, geographical_location FROM locations
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY seq DESC) = 1),
ev AS (
  SELECT geographical_location_oid, NULL::BIGINT AS change_lsn, 'snapshot' AS op, geographical_location,
         NULL::TIMESTAMPTZ AS changed_at FROM latest
  UNION ALL
  SELECT DISTINCT geographical_location_oid, change_lsn, op, geographical_location, changed_at FROM location_changes),
v AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY geographical_location_oid ORDER BY change_lsn NULLS FIRST) AS valid_to FROM ev)
SELECT geographical_location_oid, change_lsn, geographical_location, changed_at AS valid_from, valid_to
FROM v WHERE op <> 'delete'
"""


def enrich_detections_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each detection with the location name valid at its detection time."""
    history = mapping.location_mapping_history(locations(spark, root), location_changes(spark, root))
    return mapping.enrich_as_of(detections(spark, root), history)


ENRICH_DETECTIONS_AS_OF_SQL = "WITH h AS (" + LOCATION_MAPPING_HISTORY_SQL.strip() + """)
SELECT d.*, h.geographical_location FROM detections d
LEFT JOIN h ON d.geographical_location_oid = h.geographical_location_oid
  AND (h.valid_from IS NULL OR h.valid_from <= to_timestamp(d.timestamp_detected))
  AND (h.valid_to IS NULL OR to_timestamp(d.timestamp_detected) < h.valid_to)
"""


def enrich_with_current_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every detection with its name in the mapping after all changes."""
    current = mapping.location_mapping_upsert(locations(spark, root), location_changes(spark, root))
    return enrich.lookup_join(detections(spark, root), current)


ENRICH_WITH_CURRENT_MAPPING_SQL = "WITH " + CURRENT_MAPPING_CTE + """
SELECT d.*, a.geographical_location FROM detections d
LEFT JOIN after a ON d.geographical_location_oid = a.geographical_location_oid
"""


def location_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot names of one id that differ only in case, white space or Unicode form."""
    return mapping.location_name_variants(locations(spark, root))
