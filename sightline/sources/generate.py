"""Seeded synthetic detections and locations, generated as distributed Spark jobs.

Each value is hashed from the seed, a column tag and the row id, so the rows do
not depend on how the id range is split into partitions.  u(tag) is the first
eight hex digits of md5('<seed>:<tag>:<id>') as an unsigned number and
s(tag) = u(tag) - 2^31.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Item labels and street names of the synthetic tables, in index order.
ITEM_NAMES = ["ItemName1", "ItemName2", "ItemName3", "ItemName4", "ItemName5"]
STREET_NAMES = ["StreetA", "StreetB", "StreetC", "StreetD", "StreetE"]


def _u(seed: int, tag: str) -> Column:
    text = F.concat(F.lit(f"{seed}:{tag}:"), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _s(seed: int, tag: str) -> Column:
    return _u(seed, tag) - F.lit(2**31)


def _key(seed: int, tag: str) -> Column:
    # Signed remainder: keys span -89..109 and 10 is twice as likely as the rest.
    return (F.lit(10) + _s(seed, tag) % 100).cast("bigint")


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index % len(values) + 1).cast("int"))


def _range(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def generate_detections(
    spark: SparkSession, n: int = 1_000_000, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """`n` synthetic detections in the declared detections schema."""
    return _range(spark, n, partitions).select(
        _key(seed, "det_key").alias("geographical_location_oid"),
        _s(seed, "camera").cast("int").alias("video_camera_oid"),
        _s(seed, "detection").cast("int").alias("detection_oid"),
        _pick(ITEM_NAMES, _u(seed, "item")).alias("item_name"),
        _s(seed, "time").cast("int").alias("timestamp_detected"),
    )


def generate_locations(
    spark: SparkSession, n: int = 1_000, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """`n` synthetic lookup rows; ids repeat and `seq` (the row id) decides the winner."""
    return _range(spark, n, partitions).select(
        _key(seed, "loc_key").alias("geographical_location_oid"),
        _pick(STREET_NAMES, _u(seed, "street")).alias("geographical_location"),
        F.col("id").alias("seq"),
    )
