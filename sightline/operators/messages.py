"""Broker records: decoding, sanitising, quarantining and delivery statistics.

Every operator works on the raw broker table (topic, msg_partition,
msg_offset, msg_ts, ts_type, msg_key, payload).  A message is named by
(topic, msg_partition, msg_offset); rows equal in those are replays of one
message and identical, so deduplicating on the identity is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.payload import decode_payload
from sightline.functions.time import epoch_to_timestamp, timestamp_to_utc_date
from sightline.schemas import DETECTION_COLUMNS, MESSAGE_IDENTITY


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the five decoded detection columns and `reason` (NULL when valid).

    Messages that have these columns already are returned as they are, so several
    operators can share one decoding.
    """
    decoded = {*DETECTION_COLUMNS, "reason"} <= {*messages.columns}
    return messages if decoded else decode_payload(messages, "payload")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; replays are identical rows, so any copy will do."""
    return messages.dropDuplicates(MESSAGE_IDENTITY)


def valid_detections(messages: DataFrame) -> DataFrame:
    """Five detection columns of every valid message, one row per message (retries kept).

    Payloads are decoded before replays are dropped: replays are identical
    rows, so either order gives the same rows, and the shuffle on the message
    identity then carries the small decoded columns instead of the payload.
    """
    decoded = decode_messages(messages).where(F.col("reason").isNull())
    per_message = decoded.select(*MESSAGE_IDENTITY, *DETECTION_COLUMNS).dropDuplicates(MESSAGE_IDENTITY)
    return per_message.select(*DETECTION_COLUMNS)


def valid_detection_rows(messages: DataFrame) -> DataFrame:
    """Five detection columns of every valid row, replays and retries kept.

    Cheapest input for set comparisons, where multiplicity does not matter:
    no shuffle on the message identity is needed.
    """
    decoded = decode_messages(messages)
    return decoded.where(F.col("reason").isNull()).select(*DETECTION_COLUMNS)


def sanitize_messages(messages: DataFrame) -> DataFrame:
    """Distinct five-column detections among valid messages (replays and retries once)."""
    return valid_detection_rows(messages).dropDuplicates(DETECTION_COLUMNS)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """One row per invalid message identity, payload as received and the first problem."""
    decoded = decode_messages(messages).where(F.col("reason").isNotNull())
    return distinct_messages(
        decoded.select(*MESSAGE_IDENTITY, "payload", "reason")
    )


def message_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, msg_partition): offset range, distinct offsets and missing offsets."""
    per_offset = messages.select("topic", "msg_partition", "msg_offset").distinct()
    return (
        per_offset.groupBy("topic", "msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .withColumn(
            "missing",
            F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("messages"),
        )
    )


def arrival_delay_percentiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival date: valid messages and approximate p50/p95/p99 of arrival delay.

    delay = msg_ts - detection instant, in seconds.  `percentile_approx` keeps a
    bounded sketch per date (relative rank error about 1 / accuracy).
    """
    valid = decode_messages(messages).where(F.col("reason").isNull())
    # Decoded first, so the shuffle that drops replays carries no payload text.
    decoded = valid.select(*MESSAGE_IDENTITY, "msg_ts", "timestamp_detected").dropDuplicates(MESSAGE_IDENTITY)
    delay = (
        F.unix_micros(F.col("msg_ts")) - F.unix_micros(epoch_to_timestamp("timestamp_detected"))
    ) / F.lit(1_000_000.0)
    return (
        decoded.select(timestamp_to_utc_date("msg_ts").alias("arrival_date"), delay.alias("delay"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .select(
            "arrival_date",
            "messages",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p95"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def delivery_by_day(messages: DataFrame) -> DataFrame:
    """Per UTC arrival date: records, messages, replays, valid messages, distinct detections, retries.

    rows counts raw broker records; messages distinct identities; replays =
    rows - messages.  valid_messages counts identities with a valid payload,
    distinct_detections the distinct five-column tuples among them, and
    retries = valid_messages - distinct_detections (a producer resending a
    detection at a new offset); retry_share = retries / valid_messages.

    Three stacked aggregations, each partial before its shuffle: per message
    (replays are identical rows, so every column is a grouping key), per
    (date, tuple), then per date.  Invalid messages share one NULL tuple
    group per date, which the partial aggregation keeps small.
    """
    decoded = decode_messages(messages).select(
        *MESSAGE_IDENTITY,
        timestamp_to_utc_date("msg_ts").alias("arrival_date"),
        F.col("reason").isNull().alias("valid"),
        *DETECTION_COLUMNS,
    )
    per_message = decoded.groupBy(*MESSAGE_IDENTITY, "arrival_date", "valid", *DETECTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_tuple = per_message.groupBy("arrival_date", "valid", *DETECTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("msgs"), F.sum("copies").alias("rows")
    )
    per_day = per_tuple.groupBy("arrival_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("msgs").cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("msgs"))), F.lit(0)).cast("bigint").alias("valid_messages"),
        F.count_if("valid").cast("bigint").alias("distinct_detections"),
    )
    retries = F.col("valid_messages") - F.col("distinct_detections")
    return per_day.select(
        "arrival_date",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("replays"),
        "valid_messages",
        "distinct_detections",
        retries.alias("retries"),
        F.when(F.col("valid_messages") > 0, retries / F.col("valid_messages")).cast("double").alias("retry_share"),
    )
