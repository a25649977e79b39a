"""Declared schemas of the detection tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DETECTIONS = StructType(
    [
        StructField("geographical_location_oid", LongType(), False),
        StructField("video_camera_oid", IntegerType(), False),
        StructField("detection_oid", IntegerType(), False),
        StructField("item_name", StringType(), False),
        StructField("timestamp_detected", IntegerType(), False),
    ]
)

LOCATIONS = StructType(
    [
        StructField("geographical_location_oid", LongType(), False),
        StructField("geographical_location", StringType(), False),
    ]
)

LOCATIONS_WITH_SEQ = StructType(LOCATIONS.fields + [StructField("seq", LongType(), False)])

ENRICHED = StructType(
    DETECTIONS.fields + [StructField("geographical_location", StringType(), True)]
)

TOP_ITEMS = StructType(
    [
        StructField("item_name", StringType(), False),
        StructField("count", LongType(), False),
    ]
)

DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]
KEY = "geographical_location_oid"
NAME = "geographical_location"
ORDER = "seq"

MESSAGES = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("msg_partition", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("msg_ts", TimestampType(), True),
        StructField("ts_type", IntegerType(), True),
        StructField("msg_key", StringType(), True),
        StructField("payload", StringType(), True),
    ]
)

LOCATION_CHANGES = StructType(
    [
        StructField("change_lsn", LongType(), True),
        StructField("op", StringType(), True),
        StructField("geographical_location_oid", LongType(), True),
        StructField("geographical_location", StringType(), True),
        StructField("changed_at", TimestampType(), True),
    ]
)

# Log of the upload service: one row for each detection that a camera uploaded.
UPLOADS = StructType(
    [
        StructField("upload_seq", LongType(), True),
        StructField("uploaded_at", TimestampType(), True),
        StructField("video_camera_oid", IntegerType(), True),
        StructField("item_name", StringType(), True),
        StructField("timestamp_detected", IntegerType(), True),
    ]
)

# A broker message is named by these three columns; rows equal in them are replays.
MESSAGE_IDENTITY = ["topic", "msg_partition", "msg_offset"]
