"""Per-camera and per-location activity: sessions, silences, volumes, duplicates.

Detections are heavily skewed (one location or camera may hold a large share of
all rows), so nothing here sorts a whole camera in one task.  Time-ordered
operators first reduce each camera to one summary row per time bucket no wider
than the gap they look for; inside such a bucket consecutive times are always
closer than the gap, so only bucket boundaries can split.  The per-camera
window then runs over bucket summaries, whose number is bounded by the
camera's active time span, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.time import epoch_floor, epoch_to_timestamp
from sightline.schemas import DETECTION_COLUMNS
from sightline.sources.parquet import stage

CAMERA = "video_camera_oid"
LOCATION = "geographical_location_oid"
TIME = "timestamp_detected"


def _bucket_summaries(detections: DataFrame, width: int) -> DataFrame:
    """(camera, bucket) -> first, last time and rows; partial aggregation before the shuffle."""
    return (
        detections.select(CAMERA, F.col(TIME).cast("bigint").alias("t"))
        .groupBy(CAMERA, epoch_floor("t", width).alias("bucket"))
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("rows"))
    )


def camera_sessions(detections: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per camera: a new session wherever the silence exceeds `gap_seconds`.

    Output: video_camera_oid, session_start, session_end (instants of the first
    and last detection) and detections (rows, repeats counted).
    """
    buckets = _bucket_summaries(detections, gap_seconds).drop("bucket")
    w = Window.partitionBy(CAMERA).orderBy("first")
    edges = buckets.select(
        "*",
        F.coalesce(F.col("first") - F.lag("last").over(w) > gap_seconds, F.lit(True)).alias("starts"),
        F.coalesce(F.lead("first").over(w) - F.col("last") > gap_seconds, F.lit(True)).alias("ends"),
        F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("through"),
    ).where("starts OR ends")
    # A session ends in the bucket that it starts in, or else in the next of these; so the one sort serves
    # all, and no task holds its sessions in memory.
    at_end = lambda c: F.when(F.col("ends"), F.col(c)).otherwise(F.lead(c).over(w))
    sessions = edges.select("*", at_end("last").alias("end"), at_end("through").alias("total")).where("starts")
    return sessions.select(
        CAMERA,
        epoch_to_timestamp("first").alias("session_start"),
        epoch_to_timestamp("end").alias("session_end"),
        (F.col("total") - F.col("through") + F.col("rows")).alias("detections"),
    )


def camera_silence_gaps(detections: DataFrame, gap_seconds: int = 21600) -> DataFrame:
    """Silences longer than `gap_seconds` between consecutive detection times of a camera.

    Output: video_camera_oid, gap_start, gap_end (instants of the detections
    around the silence) and gap_seconds.  Repeated times do not create gaps.
    """
    buckets = _bucket_summaries(detections, gap_seconds)
    w = Window.partitionBy(CAMERA).orderBy("bucket")
    paired = buckets.select(CAMERA, F.lag("last").over(w).alias("prev"), F.col("first").alias("next"))
    return paired.where(F.col("next") - F.col("prev") > gap_seconds).select(
        CAMERA,
        epoch_to_timestamp("prev").alias("gap_start"),
        epoch_to_timestamp("next").alias("gap_end"),
        (F.col("next") - F.col("prev")).cast("bigint").alias("gap_seconds"),
    )


def camera_activity_summary(detections: DataFrame) -> DataFrame:
    """Per camera: rows, distinct items, distinct locations, first and last detection."""
    seen = detections.groupBy(CAMERA, "item_name", LOCATION).agg(
        F.count(F.lit(1)).alias("n"), F.min(TIME).alias("first"), F.max(TIME).alias("last")
    )
    return seen.groupBy(CAMERA).agg(
        F.sum("n").alias("detections"),
        F.count_distinct("item_name").alias("items"),
        F.count_distinct(LOCATION).alias("locations"),
        epoch_to_timestamp(F.min("first")).alias("first_seen"),
        epoch_to_timestamp(F.max("last")).alias("last_seen"),
    )


def cameras_multiple_locations(detections: DataFrame) -> DataFrame:
    """Cameras reporting at least two location ids, with their main id and its share of rows.

    Counted per (camera, location) first, so the per-camera step sees one row
    per location the camera reports, never the camera's raw rows.
    """
    pairs = detections.groupBy(CAMERA, LOCATION).agg(F.count(F.lit(1)).alias("n"))
    per_camera = pairs.groupBy(CAMERA).agg(
        F.count(F.lit(1)).alias("locations"),
        # Most rows first; on a tie the smaller id wins (negated so that max picks it).
        F.max_by(F.col(LOCATION), F.struct(F.col("n"), -F.col(LOCATION))).alias("main_location"),
        F.max(F.struct(F.col("n"), -F.col(LOCATION)))["n"].alias("main_rows"),
        F.sum("n").alias("rows"),
    )
    return per_camera.where(F.col("locations") >= 2).select(
        CAMERA,
        F.col("locations").cast("bigint").alias("locations"),
        "main_location",
        (F.col("main_rows") / F.col("rows")).cast("double").alias("main_share"),
    )


def distinct_cameras_per_location(detections: DataFrame) -> DataFrame:
    """Per location id: exact distinct cameras and rows.

    Two aggregations instead of a distinct aggregate: (location, camera) pairs
    are counted first, which also spreads a hot location over many tasks.
    """
    pairs = detections.groupBy(LOCATION, CAMERA).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(LOCATION).agg(
        F.count(F.lit(1)).alias("cameras"), F.sum("n").cast("bigint").alias("detections")
    )


def approx_distinct_cameras_per_location(detections: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per location id: estimated distinct cameras from an HLL sketch of 2^lg_k registers.

    The sketch is exact for small counts and its memory is fixed per location
    (lg_k = 12 gives a relative standard error of about 1.6%).
    """
    return detections.groupBy(LOCATION).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(CAMERA), lg_k)).cast("bigint").alias("cameras_estimate")
    )


def duplicate_detections(detections: DataFrame) -> DataFrame:
    """Distinct five-column rows occurring at least twice, with their number of copies."""
    return (
        detections.groupBy(*DETECTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_detections(detections: DataFrame) -> DataFrame:
    """One row per distinct five-column detection; labels compared byte for byte."""
    return detections.select(*DETECTION_COLUMNS).distinct()


def out_of_range_timestamps(detections: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose time is before `start` or at or after `end` (epoch seconds); pushed to the scan."""
    return detections.where((F.col(TIME) < start) | (F.col(TIME) >= end))


def camera_location_spans(detections: DataFrame) -> DataFrame:
    """For cameras reporting two or more location ids: per id, first and last detection and rows.

    One aggregate per (camera, id), partial before the shuffle; the number of
    ids per camera is then counted with a window over those few rows, so no
    camera's raw rows meet in one task.
    """
    pairs = detections.groupBy(CAMERA, LOCATION).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    ids = F.count(F.lit(1)).over(Window.partitionBy(CAMERA))
    return (
        pairs.withColumn("locations", ids)
        .where(F.col("locations") >= 2)
        .select(
            CAMERA,
            LOCATION,
            epoch_to_timestamp("first").alias("first_seen"),
            epoch_to_timestamp("last").alias("last_seen"),
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def camera_location_runs(detections: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each camera's consecutive runs of one location id, in detection-time order.

    Rows are ordered by (timestamp_detected, geographical_location_oid); a run
    ends where the next row reports another id.  Output: video_camera_oid,
    geographical_location_oid, run_start, run_end (instants of its first and
    last row) and rows (repeats counted).

    No step sorts a whole camera, however many rows it sends: rows are reduced
    to distinct (camera, second, id) points; runs are cut inside (camera,
    `bucket_seconds` bucket) windows, which hold at most `bucket_seconds` x ids
    points; each bucket is summarised as one row (its run count, first and
    last id), and a per-camera window over those summaries - bounded by the
    camera's active span, not its rows - numbers the runs camera-wide, a run
    that crosses a bucket edge keeping the number of its predecessor.  The
    final aggregation by (camera, run number) is an ordinary partial-then-
    shuffle group.
    """
    points = detections.groupBy(CAMERA, F.col(TIME).cast("bigint").alias("t"), LOCATION).agg(
        F.count(F.lit(1)).alias("n")
    )
    points = points.withColumn("bucket", epoch_floor("t", bucket_seconds))
    order = [F.col("t"), F.col(LOCATION).asc_nulls_first()]
    w_local = Window.partitionBy(CAMERA, "bucket").orderBy(*order)
    starts = F.coalesce(~F.col(LOCATION).eqNullSafe(F.lag(LOCATION).over(w_local)), F.lit(True))
    # Both the summaries and the result start from the runs, which are far fewer than the rows.
    local = stage(
        points.withColumn("new", starts.cast("int"))
        .withColumn("local_run", F.sum("new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(CAMERA, "bucket", "local_run")
        .agg(
            F.first(LOCATION).alias(LOCATION),
            F.min("t").alias("start"),
            F.max("t").alias("end"),
            F.sum("n").alias("rows"),
        )
    )
    # One row per (camera, bucket): run count and the ids of its first and last run.
    ends = F.struct(F.col("local_run"), F.col(LOCATION).alias("k"))
    summary = local.groupBy(CAMERA, "bucket").agg(
        F.max("local_run").alias("m"),
        F.min(ends)["k"].alias("first_k"),
        F.max(ends)["k"].alias("last_k"),
    )
    w_cam = Window.partitionBy(CAMERA).orderBy("bucket")
    carried = F.coalesce(F.col("first_k").eqNullSafe(F.lag("last_k").over(w_cam)), F.lit(False)).cast("int")
    # Runs numbered through this bucket, less its own: the number before its first run.
    offsets = (
        summary.withColumn("fresh", F.col("m") - carried)
        .withColumn("through", F.sum("fresh").over(w_cam.rowsBetween(Window.unboundedPreceding, 0)))
        .select(CAMERA, "bucket", (F.col("through") - F.col("m")).alias("offset"))
    )
    runs = local.join(offsets, [CAMERA, "bucket"]).withColumn("run", F.col("offset") + F.col("local_run"))
    return runs.groupBy(CAMERA, "run", LOCATION).agg(
        epoch_to_timestamp(F.min("start")).alias("run_start"),
        epoch_to_timestamp(F.max("end")).alias("run_end"),
        F.sum("rows").cast("bigint").alias("rows"),
    ).drop("run")
