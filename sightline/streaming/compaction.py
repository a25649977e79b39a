"""Few files for each date from the many small ones that a stream leaves in the message archive.

The compaction is itself a stream over the archive's files, so each file is taken
once, also when the archiving stream goes on writing.  Messages go to a table by
arrival date, of which only dates with new messages are written again.  The small
files stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from sightline import schemas
from sightline.functions.time import timestamp_to_utc_date
from sightline.schemas import MESSAGE_IDENTITY
from sightline.sources.dated import DatedTable
from sightline.sources.parquet import stage
from sightline.streaming.jobs import message_stream
from sightline.streaming.tables import add_batches

DATE = "arrival_date"
FILE_BYTES = 256 * 1024 * 1024

_FILE = ["_metadata.file_path", "_metadata.file_size"]


def compacted_archive(path: str) -> DatedTable:
    """The archive's messages by UTC date of arrival."""
    return DatedTable(path, StructType([*schemas.MESSAGES.fields, StructField(DATE, DateType())]), DATE)


def with_arrival_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn(DATE, timestamp_to_utc_date("msg_ts"))


def rows_per_file(dated: DataFrame) -> DataFrame:
    """Rows of each date in each file: arrival_date, file_path, file_size, messages."""
    return dated.groupBy(DATE, "file_path", "file_size").agg(F.count(F.lit(1)).alias("messages"))


def _files_needed(counts: DataFrame, file_bytes: int) -> DataFrame:
    """Over how many files to spread each date, by its share of the bytes of the files that hold it."""
    in_file = F.sum("messages").over(Window.partitionBy("file_path"))
    sized = counts.withColumn("size", F.col("file_size") * F.col("messages") / in_file)
    return sized.groupBy(DATE).agg(F.ceil(F.sum("size") / file_bytes).alias("files"))


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    table: str,
    checkpoint: str,
    file_bytes: int = FILE_BYTES,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring messages that have arrived since the last run into the table by date, about `file_bytes` to a file.

    A date's new messages are merged with those stored, each identity once, so a
    batch that runs again after a restart repeats nothing; until its write has
    ended, readers see the dates as they were.
    """
    store = compacted_archive(table)
    arrived = with_arrival_date(message_stream(spark, archive_path, max_files_per_trigger).select("*", *_FILE))

    def add(batch: DataFrame, number: int) -> None:
        new = stage(rows_per_file(batch))
        dates = [r[0] for r in new.select(DATE).distinct().collect()]  # one value for each day
        stored = store.read(batch.sparkSession, dates)
        rows = batch.drop("file_path", "file_size").unionByName(stored).dropDuplicates(MESSAGE_IDENTITY)
        if stored.inputFiles():
            new = new.unionByName(rows_per_file(stored.select(DATE, *_FILE)))
        files = F.broadcast(_files_needed(new, file_bytes))  # one row for each day
        store.replace(rows.join(files, DATE, "left"), F.coalesce("files", F.lit(1)))

    return add_batches(arrived, add, checkpoint, available_now, interval, "compact_message_archive")


def compaction_report(spark: SparkSession, archive_path: str, table: str) -> DataFrame:
    """Per arrival date, its stored messages, and the files that held them in the archive and hold them now."""
    archived = with_arrival_date(spark.read.schema(schemas.MESSAGES).parquet(archive_path).select("msg_ts", *_FILE))
    stored = compacted_archive(table).read(spark).select(DATE, *_FILE)
    files = rows_per_file(archived).withColumn("now", F.lit(False)).unionByName(rows_per_file(stored).withColumn("now", F.lit(True)))
    return files.groupBy(DATE).agg(
        F.sum(F.when(F.col("now"), F.col("messages"))).alias("messages"),
        F.count_if(~F.col("now")).alias("files_before"),
        F.count_if("now").alias("files_after"),
    )
