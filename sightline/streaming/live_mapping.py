"""Enriched detections kept right while both the detections and the location names arrive as streams.

Both sources feed one streaming query, so each of its batches knows all that came
before.  New detections get the name valid at their time by the changes known so far.
A change that comes late corrects only rows whose name it alters: the corrected row is
added to the table, where the newest row of a detection counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline import schemas
from sightline.functions.time import epoch_to_timestamp
from sightline.operators.mapping import LSN, enrich_as_of, names_by_time
from sightline.operators.messages import decode_messages
from sightline.schemas import DETECTION_COLUMNS, KEY, NAME
from sightline.sources.merged import MergedTable
from sightline.sources.parquet import parquet_scan
from sightline.sources.tables import read_stream_parquet
from sightline.streaming.jobs import message_stream
from sightline.streaming.tables import add_batches


def known_changes(path: str) -> MergedTable:
    """Changes of location names that have arrived, each once."""
    return MergedTable(path, [KEY, LSN], {c: F.max(c) for c in ("op", NAME, "changed_at")})


def named_detections(path: str) -> MergedTable:
    """Distinct detections with the name that the newest batch gave them."""
    return MergedTable(path, DETECTION_COLUMNS, {"named": F.max("named")})


def read_named_detections(spark: SparkSession, table: str) -> DataFrame:
    """Detections with the location name valid at their time, by all changes that have arrived."""
    return named_detections(table).read(spark).select(*DETECTION_COLUMNS, f"named.{NAME}")


def enrich_with_live_mapping(
    spark: SparkSession,
    messages_path: str,
    locations_path: str,
    changes_path: str,
    table: str,
    changes_table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Name the detections of the broker stream by a mapping whose changes are a stream too.

    The stored detections are read only in batches that bring changes, and of
    them only those are joined that lie after a change of their location.
    """
    detections = decode_messages(message_stream(spark, messages_path, max_files_per_trigger)).where("reason IS NULL")
    changes = read_stream_parquet(spark, changes_path, schemas.LOCATION_CHANGES, max_files_per_trigger)
    changes = changes.where(F.col(KEY).isNotNull())
    both = detections.select(*DETECTION_COLUMNS).unionByName(changes, allowMissingColumns=True)
    stored, known = named_detections(table), known_changes(changes_table)

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        known.add(batch.where(F.col(LSN).isNotNull()), number)
        unnamed = F.lit(None).cast(f"struct<batch:bigint,{NAME}:string>").alias("named")
        rows = batch.where(F.col(LSN).isNull()).select(*DETECTION_COLUMNS, unnamed)
        changed = known.added(session, number).groupBy(F.col(KEY).alias("changed")).agg(F.min("changed_at").alias("since"))
        if number > 0 and not changed.isEmpty():
            after = (F.col(KEY) == F.col("changed")) & (F.col("since") <= epoch_to_timestamp("timestamp_detected"))
            rows = rows.unionByName(stored.read(session).join(changed, after, "left_semi"))
        names = names_by_time(parquet_scan(session, locations_path), known.read(session))
        new_name = F.col("named").isNull() | ~F.col(f"named.{NAME}").eqNullSafe(F.col(NAME))
        named = F.struct(F.lit(number).cast("bigint").alias("batch"), F.col(NAME)).alias("named")
        stored.add(enrich_as_of(rows, names).where(new_name).select(*DETECTION_COLUMNS, named), number)

    return add_batches(both, add, checkpoint, available_now, interval, "stream_enrich_live_mapping")
