"""Structured Streaming jobs over broker records, detection files and the change feed.

Each job is started with a source path, an output path and a checkpoint
folder, and returns the running `StreamingQuery`.  Restarting a job with the
same checkpoint resumes where it stopped: file sinks commit each micro-batch
once through their own log, and `foreachBatch` sinks write idempotently (a
re-run batch overwrites what the same batch wrote before).

Deduplication state lives in the state store; for very large streams set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider before
the first start so the state spills to local disk instead of the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import schemas
from sightline.functions.time import epoch_to_timestamp
from sightline.operators import ranking
from sightline.operators.enrich import enrich, last_value_per_key, lookup_join
from sightline.operators.mapping import last_change_per_key
from sightline.operators.messages import decode_messages
from sightline.schemas import DETECTION_COLUMNS, KEY, MESSAGE_IDENTITY, NAME
from sightline.sources.merged import MergedTable
from sightline.sources.parquet import parquet_scan
from sightline.sources.tables import read_stream_parquet


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _append_parquet(df: DataFrame, output: str, checkpoint: str, available_now: bool, interval: str | None, name: str):
    w = df.writeStream.queryName(name).format("parquet").outputMode("append")
    w = w.option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start(output)


def message_stream(spark: SparkSession, messages_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records as a stream, with the declared broker schema."""
    return read_stream_parquet(spark, messages_path, schemas.MESSAGES, max_files_per_trigger)


def sanitized_stream(messages: DataFrame) -> DataFrame:
    """Valid detections of a broker stream, each distinct five-column tuple once.

    The set of tuples seen is kept in checkpointed state, so replays and
    producer retries are dropped across micro-batches and restarts.
    """
    decoded = decode_messages(messages).where(F.col("reason").isNull())
    return decoded.select(*DETECTION_COLUMNS).dropDuplicates(DETECTION_COLUMNS)


def archive_messages(
    spark: SparkSession,
    messages_path: str,
    archive_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every broker message, unparsed, to a Parquet archive, each identity once."""
    stream = message_stream(spark, messages_path, max_files_per_trigger).dropDuplicates(MESSAGE_IDENTITY)
    return _append_parquet(stream, archive_path, checkpoint, available_now, interval, "archive_camera_messages")


def sanitize_messages(
    spark: SparkSession,
    messages_path: str,
    detections_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over one broker stream: sanitised detections and quarantined messages.

    Detections go to `detections_path` in the detections schema, one row per
    distinct tuple; every invalid message identity goes once to
    `quarantine_path` with its payload and the first problem found.
    """
    stream = message_stream(spark, messages_path, max_files_per_trigger)
    good = _append_parquet(
        sanitized_stream(stream), detections_path, f"{checkpoint}/detections", available_now, interval, "sanitized_detections"
    )
    bad = (
        decode_messages(stream)
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_IDENTITY, "payload", "reason")
        .dropDuplicates(MESSAGE_IDENTITY)
    )
    quarantine = _append_parquet(bad, quarantine_path, f"{checkpoint}/quarantine", available_now, interval, "quarantined_messages")
    return good, quarantine


def enrich_message_stream(
    spark: SparkSession,
    messages_path: str,
    locations_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sanitised broker detections joined, per micro-batch, to the current location names.

    The lookup is measured when the job starts and broadcast if it is small.
    """
    detections = sanitized_stream(message_stream(spark, messages_path, max_files_per_trigger))
    lookup = last_value_per_key(parquet_scan(spark, locations_path))
    enriched = lookup_join(detections, lookup)
    return _append_parquet(enriched, output, checkpoint, available_now, interval, "enriched_message_detections")


def enrich_detection_files(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich detection files as they land; each file is processed once across restarts.

    The lookup is measured when the job starts and broadcast if it is small.
    """
    files = read_stream_parquet(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger)
    enriched = enrich(files, parquet_scan(spark, locations_path))
    return _append_parquet(enriched, output, checkpoint, available_now, interval, "enriched_detection_files")


def _overwrite_each_batch(df: DataFrame, output: str, checkpoint: str, shape, available_now, interval, name):
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(output)

    w = df.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(write), available_now, interval).start()


def top_items_stream(
    spark: SparkSession,
    messages_path: str,
    output: str,
    checkpoint: str,
    n: int = 3,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts per item in checkpointed state; the top `n` is rewritten after every batch."""
    n = ranking.check_n(n)
    counts = ranking.count_by_key(sanitized_stream(message_stream(spark, messages_path, max_files_per_trigger)))
    return _overwrite_each_batch(
        counts, output, checkpoint, lambda b: ranking.top_n(b, n), available_now, interval, "stream_top_items"
    )


def location_name_counts_stream(
    spark: SparkSession,
    messages_path: str,
    locations_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running detections per current location name.

    State holds one count per location id; each batch names the ids with the
    current lookup and sums per name, so a renamed id moves its whole count.
    """
    per_id = ranking.count_by_key(
        sanitized_stream(message_stream(spark, messages_path, max_files_per_trigger)), KEY
    ).withColumnRenamed("count", "n")

    def shape(batch: DataFrame) -> DataFrame:
        lookup = last_value_per_key(parquet_scan(spark, locations_path))
        named = lookup_join(batch, lookup)
        return named.groupBy(NAME).agg(F.sum("n").cast("bigint").alias("count"))

    return _overwrite_each_batch(per_id, output, checkpoint, shape, available_now, interval, "stream_location_name_counts")


def quarantine_reason_counts_stream(
    spark: SparkSession,
    messages_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts of invalid broker messages per reason, each message identity counted once.

    Replays are dropped on the message identity (kept in checkpointed state);
    the state of the count is one row per reason, and the whole table is
    rewritten after every batch.
    """
    bad = (
        decode_messages(message_stream(spark, messages_path, max_files_per_trigger))
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_IDENTITY, "reason")
        .dropDuplicates(MESSAGE_IDENTITY)
    )
    counts = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    return _overwrite_each_batch(
        counts, output, checkpoint, lambda b: b, available_now, interval, "stream_quarantine_reason_counts"
    )


def _timed_stream(spark, messages_path, max_files_per_trigger) -> DataFrame:
    """Valid detections with the instants of their detection and of their broker record."""
    decoded = decode_messages(message_stream(spark, messages_path, max_files_per_trigger))
    return decoded.where(F.col("reason").isNull()).select(
        *DETECTION_COLUMNS, "msg_ts", epoch_to_timestamp("timestamp_detected").alias("detected_at")
    )


def watermarked_hourly_counts(
    spark: SparkSession,
    messages_path: str,
    output: str,
    misdated_path: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    max_future_seconds: int = 3600,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: detections per (UTC hour, item), late rows dropped by a watermark, and misdated rows.

    Redeliveries are dropped within the watermark first.  Each hour is written
    once, when the watermark passes its end (append mode), so the output
    holds closed hours only.  Detections timed more than `max_future_seconds`
    after their broker record come from a wrong camera clock and would close
    hours too early; they go to `misdated_path` and are not counted.
    """
    timed = _timed_stream(spark, messages_path, max_files_per_trigger)
    misdated = F.coalesce(
        F.col("timestamp_detected").cast("bigint") > F.unix_seconds("msg_ts") + max_future_seconds, F.lit(False)
    )
    deduped = timed.where(~misdated).withWatermark("detected_at", watermark).dropDuplicatesWithinWatermark(DETECTION_COLUMNS)
    counts = deduped.groupBy(F.window("detected_at", "1 hour").alias("w"), "item_name").agg(
        F.count(F.lit(1)).alias("count")
    )
    out = counts.select(F.col("w.start").alias("hour"), "item_name", "count")
    return (
        _append_parquet(out, output, f"{checkpoint}/counts", available_now, interval, "watermarked_hourly_item_counts"),
        _append_parquet(
            timed.where(misdated).select(*DETECTION_COLUMNS, "msg_ts"),
            misdated_path,
            f"{checkpoint}/misdated",
            available_now,
            interval,
            "misdated_detections",
        ),
    )


def dedupe_within_watermark(
    spark: SparkSession,
    messages_path: str,
    output: str,
    checkpoint: str,
    watermark: str = "7 hours",
    max_delay_seconds: int = 21600,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Valid broker detections with redeliveries dropped, remembering tuples only within a watermark.

    The watermark follows the earlier of detection and broker time, so a
    camera clock that runs ahead can't make later rows late.  Messages arrive at
    most `max_delay_seconds` after their detection; where the times lie further
    apart, the camera's clock is wrong and the broker time counts, so that such
    a detection isn't taken for a late one.  The watermark is longer than that
    delay; a tuple is forgotten once it has passed.
    """
    timed = _timed_stream(spark, messages_path, max_files_per_trigger)
    delay = F.unix_seconds("msg_ts") - F.col("timestamp_detected").cast("bigint")
    event_time = F.when(delay > max_delay_seconds, F.col("msg_ts")).otherwise(F.least("detected_at", "msg_ts"))
    event = timed.withColumn("event_time", event_time).withWatermark("event_time", watermark)
    out = event.dropDuplicatesWithinWatermark(DETECTION_COLUMNS).select(*DETECTION_COLUMNS)
    return _append_parquet(out, output, checkpoint, available_now, interval, "stream_dedupe_within_watermark")


def mapping_table(path: str) -> MergedTable:
    """The last state of every location id: its name and whether it is deleted, by the change that set it."""
    return MergedTable(path, [KEY], {"state": F.max("state")})


def read_mapping_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows (id, name) of a mapping table maintained by `mapping_upsert_stream`."""
    return mapping_table(table).read(spark).where(~F.col("state.deleted")).select(KEY, f"state.{NAME}")


def mapping_upsert_stream(
    spark: SparkSession,
    locations_path: str,
    changes_path: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge the change feed, batch by batch, into a stored id -> name table.

    A batch writes only the ids that it changes.  Of an id's states the one with
    the largest change_lsn counts, the snapshot's coming before all changes, so
    an older change that arrives later is ignored, and a batch that runs again
    after a restart changes nothing.
    """
    state = lambda lsn, deleted, name: F.struct(lsn.alias("change_lsn"), deleted.alias("deleted"), name.alias(NAME)).alias("state")
    stored = mapping_table(table)
    snapshot = last_value_per_key(parquet_scan(spark, locations_path))
    stored.add(snapshot.select(KEY, state(F.lit(None).cast("bigint"), F.lit(False), F.col(NAME))), 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        last = last_change_per_key(batch)
        changed = last.select(KEY, state(F.col("change_lsn"), F.col("op") == "delete", F.col("change_name")))
        stored.add(changed, batch_id + 1)

    changes = read_stream_parquet(spark, changes_path, schemas.LOCATION_CHANGES, max_files_per_trigger)
    w = changes.writeStream.queryName("stream_location_mapping_upsert").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(merge), available_now, interval).start()


__all__ = [
    "archive_messages",
    "dedupe_within_watermark",
    "enrich_detection_files",
    "enrich_message_stream",
    "location_name_counts_stream",
    "mapping_table",
    "mapping_upsert_stream",
    "quarantine_reason_counts_stream",
    "read_mapping_table",
    "sanitize_messages",
    "top_items_stream",
    "watermarked_hourly_counts",
]
