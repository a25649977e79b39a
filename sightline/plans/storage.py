"""Queries for reading, conforming, generating, spreading and writing stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sightline import schemas
from sightline.functions.time import epoch_to_utc_date
from sightline.operators import enrich, mapping
from sightline.plans.common import detections, location_changes, locations
from sightline.plans.mapping import CURRENT_MAPPING_CTE
from sightline.sources import generate
from sightline.sources.dated import DatedTable
from sightline.sources.parquet import (
    conform_schema as conform,
    load_or_generate as load_or_gen,
    parquet_overwrite as overwrite,
    parquet_scan as scan,
    refuse_overlap,
    scratch_dir,
    stage,
)
from sightline.sources.tables import table_path

GENERATED_DETECTIONS = 1_000_000
GENERATED_LOCATIONS = 1_000
SEED = 42


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored detections table, every file once, stored schema kept."""
    return scan(spark, table_path(root, "detections"))


PARQUET_SCAN_SQL = "SELECT * FROM detections"


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stored detections conformed to the declared schema, failing on misfits."""
    return conform(scan(spark, table_path(root, "detections")), schemas.DETECTIONS)


CONFORM_SCHEMA_SQL = PARQUET_SCAN_SQL


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Enriched detections written to a fresh path, then read back."""
    enriched = enrich.enrich(detections(spark, root), locations(spark, root))
    out = f"{scratch_dir(spark)}/enriched"
    inputs = [table_path(root, "detections"), table_path(root, "locations")]
    overwrite(enriched, out, inputs)
    return spark.read.schema(schemas.ENRICHED).parquet(out)


def load_or_generate(spark: SparkSession, root: str) -> DataFrame:
    """The stored location snapshot, or seeded synthetic rows when its path is missing."""
    return load_or_gen(spark, table_path(root, "locations"), schemas.LOCATIONS_WITH_SEQ, SEED, GENERATED_LOCATIONS)


LOAD_OR_GENERATE_SQL = "SELECT geographical_location_oid, geographical_location, seq FROM locations"


def _declared(df: DataFrame, schema) -> DataFrame:
    names = [f.name for f in schema.fields]
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"table lacks declared column(s) {missing}")
    return df


def generate_detections(spark: SparkSession, root: str) -> DataFrame:
    """Seeded synthetic detections standing in for the stored table (its columns, no rows)."""
    stored = _declared(detections(spark, root), schemas.DETECTIONS)
    rows = generate.generate_detections(spark, GENERATED_DETECTIONS, SEED)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields if f.name in rows.columns])


GENERATE_DETECTIONS_SQL = """
WITH r AS (SELECT range AS id FROM range(1000000)),
u AS (
  SELECT CAST('0x' || substr(md5('42:det_key:' || id), 1, 8) AS BIGINT) - 2147483648 AS k,
         CAST('0x' || substr(md5('42:camera:' || id), 1, 8) AS BIGINT) - 2147483648 AS c,
         CAST('0x' || substr(md5('42:detection:' || id), 1, 8) AS BIGINT) - 2147483648 AS d,
         CAST('0x' || substr(md5('42:item:' || id), 1, 8) AS BIGINT) AS i,
         CAST('0x' || substr(md5('42:time:' || id), 1, 8) AS BIGINT) - 2147483648 AS t
  FROM r)
SELECT 10 + k % 100 AS geographical_location_oid, CAST(c AS INTEGER) AS video_camera_oid,
       CAST(d AS INTEGER) AS detection_oid, 'ItemName' || CAST(1 + i % 5 AS VARCHAR) AS item_name,
       CAST(t AS INTEGER) AS timestamp_detected
FROM u
"""


def generate_locations(spark: SparkSession, root: str) -> DataFrame:
    """A seeded synthetic location lookup standing in for the stored one (its columns, no rows)."""
    stored = _declared(locations(spark, root), schemas.LOCATIONS_WITH_SEQ)
    rows = generate.generate_locations(spark, GENERATED_LOCATIONS, SEED)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields if f.name in rows.columns])


GENERATE_LOCATIONS_SQL = """
WITH r AS (SELECT range AS id FROM range(1000))
SELECT 10 + (CAST('0x' || substr(md5('42:loc_key:' || id), 1, 8) AS BIGINT) - 2147483648) % 100 AS geographical_location_oid,
       'Street' || ['A', 'B', 'C', 'D', 'E'][1 + CAST('0x' || substr(md5('42:street:' || id), 1, 8) AS BIGINT) % 5] AS geographical_location,
       id AS seq
FROM r
"""


def rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Detections spread over eight partitions by timestamp, with the partition of each row."""
    alike = ("item_name", "geographical_location_oid", "video_camera_oid")
    spread = enrich.rebalance(detections(spark, root), 8, "timestamp_detected", alike)
    return spread.withColumn("partition_id", F.spark_partition_id())


REBALANCE_SQL = """
SELECT *, CAST(((timestamp_detected % 8) + 8) % 8 AS INTEGER) AS partition_id FROM detections
"""


def write_partitioned_by_date(df: DataFrame, path: str, inputs: list[str] | None = None) -> None:
    """Write `df` partitioned by `detection_date`, replacing only the dates present in `df`.

    Rows are gathered by date first, so a task writes few files; dates with
    many rows are split over several tasks.
    """
    refuse_overlap(df, path, inputs)
    (
        df.hint("rebalance", "detection_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("detection_date")
        .parquet(path)
    )


def enriched_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Enriched detections written by UTC date, then read back."""
    enriched = enrich.enrich(detections(spark, root), locations(spark, root)).withColumn(
        "detection_date", epoch_to_utc_date("timestamp_detected")
    )
    out = f"{scratch_dir(spark)}/enriched_by_date"
    inputs = [table_path(root, "detections"), table_path(root, "locations")]
    write_partitioned_by_date(enriched, out, inputs)
    schema = StructType(schemas.ENRICHED.fields + [StructField("detection_date", DateType(), True)])
    return spark.read.schema(schema).parquet(out)


ENRICHED_PARTITIONED_WRITE_SQL = """
WITH latest AS (
  SELECT geographical_location_oid, geographical_location FROM locations
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY seq DESC) = 1)
SELECT d.*, l.geographical_location,
       DATE '1970-01-01' + CAST(floor(d.timestamp_detected / 86400) AS INTEGER) AS detection_date
FROM detections d LEFT JOIN latest l USING (geographical_location_oid)
"""


def refresh_enriched_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the enriched detections by date, apply the change feed to their names, and report the dates that changed."""
    schema = StructType(schemas.ENRICHED.fields + [StructField("detection_date", DateType(), True)])
    store = DatedTable(f"{scratch_dir(spark)}/enriched_store", schema)
    enriched = enrich.enrich(detections(spark, root), locations(spark, root))
    store.replace(enriched.withColumn("detection_date", epoch_to_utc_date("timestamp_detected")))
    current = stage(mapping.location_mapping_upsert(locations(spark, root), location_changes(spark, root)))
    return enrich.refresh_names(spark, store, current)


REFRESH_ENRICHED_STORE_SQL = "WITH " + CURRENT_MAPPING_CTE + """,
r AS (
  SELECT DATE '1970-01-01' + CAST(floor(d.timestamp_detected / 86400) AS INTEGER) AS detection_date,
         d.geographical_location_oid AS k, l.geographical_location IS DISTINCT FROM a.geographical_location AS renamed
  FROM detections d LEFT JOIN latest l USING (geographical_location_oid) LEFT JOIN after a USING (geographical_location_oid))
SELECT detection_date, count(*) AS detections, count(*) FILTER (renamed) AS renamed,
       count(DISTINCT k) FILTER (renamed) AS locations
FROM r GROUP BY detection_date HAVING count(*) FILTER (renamed) > 0
"""
