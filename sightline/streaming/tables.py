"""Stored tables kept current by streams, a batch of new rows at a time.

Each job reads its source as a stream and adds what is new to a merged table
(see `sightline.sources.merged`).  Started again with the same checkpoint, it goes
on where it stopped; a batch that was cut off runs again and counts once.  The
result doesn't depend on the order of the source's files or on how they are spread
over batches and runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import schemas
from sightline.functions.payload import decode_health
from sightline.functions.time import epoch_to_utc_date
from sightline.operators.messages import decode_messages
from sightline.operators.uploads import upload_counts
from sightline.schemas import KEY, MESSAGE_IDENTITY
from sightline.sources.merged import MergedTable
from sightline.sources.tables import read_stream_parquet
from sightline.streaming.jobs import message_stream

CAMERA = "video_camera_oid"
DAYS_PER_WEEK = 7


def add_batches(
    stream: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, interval: str | None, name: str
) -> StreamingQuery:
    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(add)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()


def daily_item_counts(path: str) -> MergedTable:
    """Uploads per day of detection and item, those that missed the day's report, and the last day that any came."""
    merge = {"count": F.sum("count"), "late_count": F.sum("late_count"), "last_upload_date": F.max("last_upload_date")}
    return MergedTable(path, ["detection_date", "item_name"], merge)


def refresh_daily_item_counts(
    spark: SparkSession,
    uploads_path: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add uploads that have arrived since the last run to the table of daily item counts.

    Only new files of the log are read.  However late an upload is, it counts for
    the day of its detection.
    """
    uploads = read_stream_parquet(spark, uploads_path, schemas.UPLOADS, max_files_per_trigger)
    return add_batches(
        upload_counts(uploads), daily_item_counts(table).add, checkpoint, available_now, interval, "refresh_daily_item_counts"
    )


def camera_health(path: str) -> MergedTable:
    """Each camera's heartbeats and delivered detections, with the last of each."""
    merge = {
        "heartbeats": F.sum("heartbeats"),
        "beat": F.max("beat"),
        "detections": F.sum("detections"),
        "last_detection": F.max("last_detection"),
    }
    return MergedTable(path, [CAMERA], merge)


def refresh_camera_health(
    spark: SparkSession,
    messages_path: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each camera's last heartbeat, firmware and last delivered detection from the broker stream.

    A message counts once, however often it is replayed: its identity is kept in
    checkpointed state.  The last heartbeat is that of the newest message, of
    equal ones that with the largest partition, offset and topic, so messages
    may arrive in any order.
    """
    decoded = decode_health(message_stream(spark, messages_path, max_files_per_trigger))
    signs = decoded.where(F.col(CAMERA).isNotNull()).dropDuplicates(MESSAGE_IDENTITY)
    beat = F.struct("msg_ts", "msg_partition", "msg_offset", "topic", "firmware")
    rows = signs.select(
        CAMERA,
        F.col("is_heartbeat").cast("bigint").alias("heartbeats"),
        F.when(F.col("is_heartbeat"), beat).alias("beat"),
        F.col("is_detection").cast("bigint").alias("detections"),
        F.when(F.col("is_detection"), F.col("msg_ts")).alias("last_detection"),
    )
    return add_batches(rows, camera_health(table).add, checkpoint, available_now, interval, "refresh_camera_health")


def delivered_messages(path: str) -> MergedTable:
    """Messages with a valid detection, each once, however often it was replayed."""
    return MergedTable(path, MESSAGE_IDENTITY, {c: F.max(c) for c in ("msg_ts", CAMERA, "item_name", "timestamp_detected")})


def upload_times(path: str) -> MergedTable:
    """When each camera's detections of an item and second were uploaded."""
    return MergedTable(path, [CAMERA, "item_name", "timestamp_detected", "uploaded_at"], {"uploads": F.sum("uploads")})


def match_uploads(
    spark: SparkSession,
    messages_path: str,
    uploads_path: str,
    messages_table: str,
    uploads_table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries that keep what `missing_uploads` compares: delivered detections and upload times.

    Both are stored and not held in a streaming join's state, since a watermark
    would drop files that are read late.
    """
    decoded = decode_messages(message_stream(spark, messages_path, max_files_per_trigger)).where("reason IS NULL")
    delivered = decoded.select(*MESSAGE_IDENTITY, "msg_ts", CAMERA, "item_name", "timestamp_detected")
    uploads = read_stream_parquet(spark, uploads_path, schemas.UPLOADS, max_files_per_trigger)
    uploads = uploads.select(CAMERA, "item_name", "timestamp_detected", "uploaded_at", F.lit(1).cast("bigint").alias("uploads"))
    return (
        add_batches(delivered, delivered_messages(messages_table).add, f"{checkpoint}/messages", available_now, interval, "delivered_messages"),
        add_batches(uploads, upload_times(uploads_table).add, f"{checkpoint}/uploads", available_now, interval, "upload_times"),
    )


def missing_uploads(spark: SparkSession, messages_table: str, uploads_table: str, limit_seconds: int = 86400) -> DataFrame:
    """Delivered detections that the upload service did not get within `limit_seconds` before or after their message.

    It makes no difference how often an upload is found, so those of several batches aren't merged first.
    """
    keys = [CAMERA, "item_name", "timestamp_detected"]
    delivered = delivered_messages(messages_table).read(spark)
    uploads = upload_times(uploads_table).read(spark, merged=False).select(*(F.col(c).alias(f"up_{c}") for c in keys), "uploaded_at")
    apart = F.abs(F.unix_micros("msg_ts") - F.unix_micros("uploaded_at"))
    same = [F.col(c) == F.col(f"up_{c}") for c in keys]
    return delivered.join(uploads, [*same, apart <= limit_seconds * 1_000_000], "left_anti")


def daily_cameras(path: str) -> MergedTable:
    """For each location and day, a sketch of its cameras: a few kilobytes at most, however many there are."""
    return MergedTable(path, [KEY, "detection_date"], {"cameras": F.hll_union_agg("cameras")})


def refresh_daily_cameras(
    spark: SparkSession,
    detections_path: str,
    table: str,
    checkpoint: str,
    lg_k: int = 12,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add new detections, late ones included, to the camera sketches of their locations and days.

    `lg_k` sets the sketches' size, 2^lg_k registers, and with it the error of
    the estimates: 12 gives a relative standard error of about 1.6 %.
    """
    detections = read_stream_parquet(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger)
    days = detections.select(KEY, epoch_to_utc_date("timestamp_detected").alias("detection_date"), CAMERA)

    def add(batch: DataFrame, number: int) -> None:
        sketches = batch.groupBy(KEY, "detection_date").agg(F.hll_sketch_agg(CAMERA, lg_k).alias("cameras"))
        daily_cameras(table).add(sketches, number)

    return add_batches(days, add, checkpoint, available_now, interval, "refresh_daily_cameras")


def active_cameras(spark: SparkSession, table: str, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Estimated distinct cameras of each location in every period of `days` days, from the stored sketches.

    Output: geographical_location_oid, last_date (the period's last day) and
    cameras_estimate, for periods with any detection at the location.
    """
    periods = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("detection_date", k))
    sketches = daily_cameras(table).read(spark).select(KEY, "cameras", F.explode(periods).alias("last_date"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("cameras"))
    return sketches.groupBy(KEY, "last_date").agg(estimate.alias("cameras_estimate"))
