"""Camera health: heartbeats, their silences, and hours unlike others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.payload import decode_health
from sightline.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR
from sightline.sources.parquet import stage

CAMERA = "video_camera_oid"
LOCATION = "geographical_location_oid"
TIME = "timestamp_detected"
MICROS = 1_000_000
HOURS_PER_WEEK = 168


def heartbeat_outages(messages: DataFrame, detections: DataFrame, gap_seconds: int = 21600) -> DataFrame:
    """Silences of more than `gap_seconds` between a camera's heartbeats, with what it detected meanwhile.

    Output: video_camera_oid, silence_start and silence_end (the heartbeats
    around it; the end is NULL if none came since), detections strictly inside
    (repeats counted) and last_detection.  A camera's last silence runs to the
    newest message of all.

    Heartbeats are reduced to the first and last of each camera in buckets as
    wide as the gap, inside which no silence can be too long.  Silences are few;
    they are cut at day boundaries and joined to the detections by camera and
    day, so that each detection meets only silences of its own day.
    """
    gap = gap_seconds * MICROS
    beats = decode_health(messages.select("payload", F.unix_micros("msg_ts").alias("t"))).where("is_heartbeat")
    buckets = beats.groupBy(CAMERA, F.floor(F.col("t") / gap).alias("bucket")).agg(F.min("t").alias("first"), F.max("t").alias("start"))
    newest = messages.agg(F.unix_micros(F.max("msg_ts"))).first()[0] or 0
    following = F.lead("first").over(Window.partitionBy(CAMERA).orderBy("bucket"))
    silences = buckets.select(CAMERA, "start", following.alias("next"), F.coalesce(following, F.lit(newest)).alias("end"))
    silences = stage(silences.where(F.col("end") - F.col("start") > gap))

    day = lambda micros: F.floor(micros / (SECONDS_PER_DAY * MICROS))
    days = silences.select(CAMERA, "start", "end", F.explode(F.sequence(day(F.col("start")), day(F.col("end")))).alias("day"))
    seconds = detections.groupBy(CAMERA, F.col(TIME).cast("bigint").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    seconds = seconds.withColumn("t", F.col("second") * MICROS).withColumn("day", day(F.col("t")))
    inside = seconds.join(days, [CAMERA, "day"]).where("t > start AND t < end")
    seen = inside.groupBy(CAMERA, "start").agg(F.sum("n").alias("n"), F.max("second").alias("last"))
    return silences.join(seen, [CAMERA, "start"], "left").select(
        CAMERA,
        F.timestamp_micros("start").alias("silence_start"),
        F.timestamp_micros("next").alias("silence_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("detections"),
        F.timestamp_seconds("last").alias("last_detection"),
    )


def _median(values: Column) -> Column:
    """Median of a non-empty array of numbers; of the middle two, their mean."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda k: F.get(ordered, F.floor(k / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / F.lit(2.0)


def unusual_location_hours(detections: DataFrame, start: int, end: int, factor: float = 5.0) -> DataFrame:
    """Hours in which a location's detections are far from what is normal for that hour of the week.

    Only rows from `start` to `end` (epoch seconds, end exclusive) count; an
    hour without any counts 0.  Output: geographical_location_oid, hour,
    detections, `normal` (the median over the span's hours with the same weekday
    and time) and `spread` (the median distance from it, but at least its square
    root and 1), for hours more than `factor` spreads away.

    A single outlier moves neither median.  Rows are counted by hour first; the
    counts of one hour of the week are as many as the span has weeks, so each
    group is a short array.
    """
    hours = (end - start) // SECONDS_PER_HOUR
    counts = (
        detections.where((F.col(TIME) >= start) & (F.col(TIME) < end))
        .groupBy(LOCATION, F.floor((F.col(TIME).cast("bigint") - start) / SECONDS_PER_HOUR).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    slot = F.col("hour") % HOURS_PER_WEEK
    weeks = counts.groupBy(LOCATION, slot.alias("slot")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("counted")
    )
    same_hours = F.sequence(F.col("slot"), F.lit(hours - 1).cast("bigint"), F.lit(HOURS_PER_WEEK).cast("bigint"))
    weeks = weeks.withColumn("hours", same_hours)
    weeks = weeks.withColumn("counts", F.transform("hours", lambda h: F.coalesce(F.try_element_at("counted", h), F.lit(0))))
    weeks = weeks.withColumn("normal", _median(F.col("counts")))
    distance = _median(F.transform("counts", lambda n: F.abs(n - F.col("normal"))))
    weeks = weeks.withColumn("spread", F.greatest(distance, F.sqrt("normal"), F.lit(1.0)))
    each = weeks.select(LOCATION, "normal", "spread", F.inline(F.arrays_zip("hours", "counts")))
    return each.where(F.abs(F.col("counts") - F.col("normal")) > factor * F.col("spread")).select(
        LOCATION,
        F.timestamp_seconds(F.col("hours") * SECONDS_PER_HOUR + start).alias("hour"),
        F.col("counts").alias("detections"),
        "normal",
        "spread",
    )
