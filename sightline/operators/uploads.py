"""The upload log: when each detection arrived, and what came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.time import epoch_to_utc_date, timestamp_to_utc_date

CAMERA = "video_camera_oid"
TIME = "timestamp_detected"


def upload_counts(uploads: DataFrame) -> DataFrame:
    """Each upload as a count of its day and item: `count`, `late_count` and `last_upload_date` of one row.

    An upload is late if it arrived on a later UTC date than the one it was
    detected on, so that a report made at the end of that day missed it.
    """
    detected, uploaded = epoch_to_utc_date(TIME), timestamp_to_utc_date("uploaded_at")
    return uploads.select(
        detected.alias("detection_date"),
        "item_name",
        F.lit(1).cast("bigint").alias("count"),
        (uploaded > detected).cast("bigint").alias("late_count"),
        uploaded.alias("last_upload_date"),
    )


def late_uploads_per_camera(uploads: DataFrame, start: int, end: int, block: int = 1 << 20) -> DataFrame:
    """Per camera, the detections uploaded after a newer one of the same camera, and by how much at most.

    Output: video_camera_oid, late_uploads and max_lateness_seconds, for cameras
    with a late upload.  Rows detected outside `start` to `end` (epoch seconds,
    end exclusive) come from wrong clocks and are left out first.

    A window over a camera's uploads finds the newest time uploaded before a row.
    Only the uploads of busy cameras, with more than `block` of them, are cut into
    blocks, so that no task sorts them all: the newest time of each block gives the
    newest of all earlier blocks, and the window runs over the block itself.
    """
    in_span = F.col(CAMERA).isNotNull() & (F.col(TIME) >= start) & (F.col(TIME) < end)
    rows = _in_blocks(uploads.where(in_span).select(CAMERA, "upload_seq", F.col(TIME).cast("bigint").alias("t")), block)
    earlier_blocks = Window.partitionBy(CAMERA).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.where("busy").groupBy(CAMERA, "block").agg(F.max("t").alias("newest"))
    newest = newest.select(CAMERA, "block", F.max("newest").over(earlier_blocks).alias("before"))
    earlier = Window.partitionBy(CAMERA, "block").orderBy("upload_seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(CAMERA, "block", "upload_seq", "t", F.max("t").over(earlier).alias("newest"))
    lateness = F.greatest("newest", "before") - F.col("t")
    late = rows.where("upload_seq IS NOT NULL").join(newest, [CAMERA, "block"], "left").select(CAMERA, lateness.alias("lateness"))
    return late.where("lateness > 0").groupBy(CAMERA).agg(
        F.count(F.lit(1)).alias("late_uploads"), F.max("lateness").alias("max_lateness_seconds")
    )


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """`rows` with `busy`, true for cameras with more than `block` rows, and the number of their `block`, in upload order.

    A busy camera's range of upload numbers is cut into equal parts.  Numbers can have
    gaps and lie unevenly, so there are 16 times as many parts as even ones would need.
    There is at most one busy camera for every `block` rows, so their list stays small.
    """
    cameras = rows.groupBy(CAMERA).agg(
        F.count(F.lit(1)).alias("n"), F.min("upload_seq").alias("first"), F.max("upload_seq").alias("last")
    )
    busy = cameras.where(F.col("n") > block).select(CAMERA, "first", "last", F.ceil(16 * F.col("n") / block).alias("parts"))
    part = F.coalesce(F.width_bucket("upload_seq", "first", "last", "parts"), F.lit(0))
    return rows.join(F.broadcast(busy), CAMERA, "left").select(*rows.columns, F.col("parts").isNotNull().alias("busy"), part.alias("block"))
