"""Streaming queries run to completion over a dataset folder, results read back.

Each query starts its streaming job with an `availableNow` trigger (read
everything present, then stop) into a fresh folder under the session's
checkpoint directory, waits for it, and returns the output table.  Run with
the same checkpoint again, a job resumes and adds only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.plans.health import HEARTBEAT_FIELDS, IS_HEARTBEAT
from sightline.plans.messages import VALID_MESSAGES_CTE
from sightline.sources.parquet import scratch_dir
from sightline.sources.tables import table_path
from sightline.streaming import compaction, jobs, live_mapping, tables


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_camera_messages(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet archive of every broker message, each identity once."""
    base = scratch_dir(spark)
    _run(jobs.archive_messages(spark, table_path(root, "camera_messages"), f"{base}/archive", f"{base}/ck"))
    return spark.read.schema(schemas.MESSAGES).parquet(f"{base}/archive")


ARCHIVE_CAMERA_MESSAGES_SQL = "SELECT DISTINCT * FROM camera_messages"


def sanitize_camera_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sanitised broker detections (quarantine written beside them), read back."""
    base = scratch_dir(spark)
    good, bad = jobs.sanitize_messages(
        spark, table_path(root, "camera_messages"), f"{base}/detections", f"{base}/quarantine", f"{base}/ck"
    )
    _run(good)
    _run(bad)
    return spark.read.schema(schemas.DETECTIONS).parquet(f"{base}/detections")


def stream_enrich_detections(spark: SparkSession, root: str) -> DataFrame:
    """Sanitised broker detections with current location names, appended by the stream."""
    base = scratch_dir(spark)
    _run(
        jobs.enrich_message_stream(
            spark, table_path(root, "camera_messages"), table_path(root, "locations"), f"{base}/out", f"{base}/ck"
        )
    )
    return spark.read.schema(schemas.ENRICHED).parquet(f"{base}/out")


def stream_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The running top three labels over sanitised broker detections, after the last batch."""
    base = scratch_dir(spark)
    _run(jobs.top_items_stream(spark, table_path(root, "camera_messages"), f"{base}/out", f"{base}/ck", 3))
    return spark.read.schema(schemas.TOP_ITEMS).parquet(f"{base}/out")


def stream_location_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running detections per current location name over the broker stream."""
    base = scratch_dir(spark)
    _run(
        jobs.location_name_counts_stream(
            spark, table_path(root, "camera_messages"), table_path(root, "locations"), f"{base}/out", f"{base}/ck"
        )
    )
    return spark.read.schema("geographical_location string, count bigint").parquet(f"{base}/out")


def watermarked_hourly_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Closed-hour counts per item over the broker stream, ten-minute watermark."""
    base = scratch_dir(spark)
    for query in jobs.watermarked_hourly_counts(
        spark, table_path(root, "camera_messages"), f"{base}/out", f"{base}/misdated", f"{base}/ck"
    ):
        _run(query)
    return spark.read.schema("hour timestamp, item_name string, count bigint").parquet(f"{base}/out")


def stream_dedupe_within_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Broker detections with redeliveries dropped within a watermark on detection time."""
    base = scratch_dir(spark)
    _run(jobs.dedupe_within_watermark(spark, table_path(root, "camera_messages"), f"{base}/out", f"{base}/ck"))
    return spark.read.schema(schemas.DETECTIONS).parquet(f"{base}/out")


def stream_detection_files_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Detection files enriched as they land, each processed once, read back."""
    base = scratch_dir(spark)
    _run(
        jobs.enrich_detection_files(
            spark, table_path(root, "detections"), table_path(root, "locations"), f"{base}/out", f"{base}/ck"
        )
    )
    return spark.read.schema(schemas.ENRICHED).parquet(f"{base}/out")


def stream_location_mapping_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored mapping table after the change feed has been merged batch by batch."""
    base = scratch_dir(spark)
    _run(
        jobs.mapping_upsert_stream(
            spark, table_path(root, "locations"), table_path(root, "location_changes"), f"{base}/mapping", f"{base}/ck"
        )
    )
    return jobs.read_mapping_table(spark, f"{base}/mapping")


def stream_quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of quarantined broker messages per reason, after the last batch."""
    base = scratch_dir(spark)
    _run(
        jobs.quarantine_reason_counts_stream(
            spark, table_path(root, "camera_messages"), f"{base}/out", f"{base}/ck"
        )
    )
    return spark.read.schema("reason string, messages bigint").parquet(f"{base}/out")


def refresh_daily_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily item counts after all uploads have been added, with what each day's first report missed."""
    base = scratch_dir(spark)
    _run(tables.refresh_daily_item_counts(spark, table_path(root, "detection_uploads"), f"{base}/counts", f"{base}/ck"))
    return tables.daily_item_counts(f"{base}/counts").read(spark)


REFRESH_DAILY_ITEM_COUNTS_SQL = """
WITH u AS (
  SELECT DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400) AS INTEGER) AS detection_date, item_name,
         CAST(make_timestamp(epoch_us(uploaded_at)) AS DATE) AS uploaded
  FROM detection_uploads)
SELECT detection_date, item_name, count(*) AS count, count(*) FILTER (uploaded > detection_date) AS late_count,
       max(uploaded) AS last_upload_date
FROM u GROUP BY ALL
"""


def stream_camera_health(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, heartbeats, firmware and delivered detections over the broker stream."""
    base = scratch_dir(spark)
    _run(tables.refresh_camera_health(spark, table_path(root, "camera_messages"), f"{base}/health", f"{base}/ck"))
    health = tables.camera_health(f"{base}/health").read(spark)
    beat = [F.col("beat.msg_ts").alias("last_heartbeat"), "beat.firmware"]
    return health.select("video_camera_oid", "heartbeats", *beat, "detections", "last_detection")


STREAM_CAMERA_HEALTH_SQL = "WITH " + VALID_MESSAGES_CTE + f""",
h AS (SELECT {HEARTBEAT_FIELDS}, msg_ts, msg_partition, msg_offset, topic FROM m WHERE {IS_HEARTBEAT}),
b AS (
  SELECT video_camera_oid, count(*) AS heartbeats, max(msg_ts) AS last_heartbeat,
         last(firmware ORDER BY msg_ts, msg_partition, msg_offset, topic) AS firmware
  FROM h GROUP BY video_camera_oid),
d AS (SELECT video_camera_oid, count(*) AS detections, max(msg_ts) AS last_detection FROM v GROUP BY video_camera_oid)
SELECT video_camera_oid, coalesce(heartbeats, 0) AS heartbeats, last_heartbeat, firmware,
       coalesce(detections, 0) AS detections, last_detection
FROM b FULL OUTER JOIN d USING (video_camera_oid)
"""


def weekly_active_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cameras of each location in every seven-day period, from daily sketches."""
    base = scratch_dir(spark)
    _run(tables.refresh_daily_cameras(spark, table_path(root, "detections"), f"{base}/cameras", f"{base}/ck"))
    return tables.active_cameras(spark, f"{base}/cameras")


def stream_missing_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Delivered detections that the upload service didn't get within a day, to request them again."""
    base = scratch_dir(spark)
    paths = table_path(root, "camera_messages"), table_path(root, "detection_uploads"), f"{base}/messages", f"{base}/uploads"
    for query in tables.match_uploads(spark, *paths, f"{base}/ck"):
        _run(query)
    return tables.missing_uploads(spark, *paths[2:])


STREAM_MISSING_UPLOADS_SQL = "WITH " + VALID_MESSAGES_CTE + """
SELECT topic, msg_partition, msg_offset, msg_ts, video_camera_oid, item_name, timestamp_detected FROM v
WHERE NOT EXISTS (
  SELECT 1 FROM detection_uploads u
  WHERE u.video_camera_oid = v.video_camera_oid AND u.item_name = v.item_name AND u.timestamp_detected = v.timestamp_detected
    AND abs(epoch_us(u.uploaded_at) - epoch_us(v.msg_ts)) <= 86400000000)
"""


def compact_message_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the broker messages, merge the archive's small files by arrival date, and report files before and after."""
    base = scratch_dir(spark)
    archive, table = f"{base}/archive", f"{base}/by_date"
    _run(jobs.archive_messages(spark, table_path(root, "camera_messages"), archive, f"{base}/ck-archive"))
    _run(compaction.compact_archive(spark, archive, table, f"{base}/ck-compact"))
    return compaction.compaction_report(spark, archive, table)


def stream_enrich_live_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Broker detections with the location name valid at their time, while name changes arrive as a stream too."""
    base = scratch_dir(spark)
    sources = [table_path(root, name) for name in ("camera_messages", "locations", "location_changes")]
    _run(live_mapping.enrich_with_live_mapping(spark, *sources, f"{base}/named", f"{base}/changes", f"{base}/ck"))
    return live_mapping.read_named_detections(spark, f"{base}/named")


# DuckDB reference SQL for the final results of the streams whose output is exact.
_VALID = "WITH " + VALID_MESSAGES_CTE + """,
s AS (SELECT DISTINCT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM v),
latest AS (
  SELECT geographical_location_oid, geographical_location FROM locations
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY seq DESC) = 1)
"""

SANITIZE_CAMERA_MESSAGES_SQL = _VALID + "SELECT * FROM s"

STREAM_ENRICH_DETECTIONS_SQL = _VALID + """
SELECT s.*, l.geographical_location FROM s LEFT JOIN latest l USING (geographical_location_oid)
"""

STREAM_TOP_ITEMS_SQL = _VALID + """
SELECT item_name, count(*) AS count FROM s GROUP BY item_name ORDER BY count DESC, item_name LIMIT 3
"""

STREAM_LOCATION_NAME_COUNTS_SQL = _VALID + """
SELECT l.geographical_location, count(*) AS count FROM s LEFT JOIN latest l USING (geographical_location_oid)
GROUP BY l.geographical_location
"""

STREAM_ENRICH_LIVE_MAPPING_SQL = _VALID + """,
c AS (
  SELECT s.*, max(struct_pack(lsn := c.change_lsn, op := c.op, name := c.geographical_location)) AS change
  FROM s LEFT JOIN location_changes c
    ON c.geographical_location_oid = s.geographical_location_oid AND c.changed_at <= to_timestamp(s.timestamp_detected)
  GROUP BY ALL)
SELECT c.* EXCLUDE change,
       CASE WHEN c.change.lsn IS NULL THEN l.geographical_location
            WHEN c.change.op <> 'delete' THEN c.change.name END AS geographical_location
FROM c LEFT JOIN latest l USING (geographical_location_oid)
"""
