"""Lookup enrichment: one current name per location id, appended to every detection.

The location snapshot repeats ids; the row with the largest order column wins.
Enrichment is a many-to-one left outer join on that reduced table, so it never
adds or loses fact rows.  The reduced lookup is broadcast only after its size
has been measured against a bound; above the bound the join shuffles both sides
on the key, and rows of frequent keys are spread over as many tasks as their number
asks for, since one location may hold a large share of all detections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.schemas import KEY, NAME, ORDER
from sightline.sources.dated import DatedTable
from sightline.sources.parquet import stage

# Largest reduced lookup (in bytes, keys plus names) that is shipped to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows of one key that meet in one task of a shuffle join, about; keys with more are spread over several.
KEY_ROWS = 4_000_000

# Tasks that every key of a stream is spread over, since its rows can't be counted beforehand.
STREAM_PARTS = 16


def last_value_per_key(
    lookup: DataFrame, key: str = KEY, value: str = NAME, order: str = ORDER
) -> DataFrame:
    """One row per non-NULL key holding the value of the row with the largest `order`.

    `order` must be unique within a key (rows equal in it are copies), which
    makes the result independent of file order and partitioning.  The
    aggregate runs partial-then-final, so a key with many rows costs one
    buffer per task before the shuffle.
    """
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order)).alias(value))
    )


def lookup_size_bytes(latest: DataFrame, key: str = KEY, value: str = NAME) -> int:
    """Size of the reduced lookup's payload: 24 bytes for each row, and its value.

    One aggregate pass over the (small) lookup side; the fact table is not read.
    """
    row = latest.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.col(value))), F.lit(0)).alias("values"),
    ).first()
    return 24 * int(row["n"]) + int(row["values"])


def frequent_keys(facts: DataFrame, key: str) -> DataFrame:
    """`__hot` and `__parts` of keys with more than `KEY_ROWS` rows: over how many tasks to spread them.

    There is at most one such key for every `KEY_ROWS` rows, so the table stays small.
    """
    counts = facts.groupBy(F.col(key).alias("__hot")).agg(F.count(F.lit(1)).alias("__n"))
    return stage(counts.where(F.col("__n") > KEY_ROWS).select("__hot", F.ceil(F.col("__n") / KEY_ROWS).alias("__parts")))


def salted_join(facts: DataFrame, lookup: DataFrame, on: Column, key: str, lookup_key: str) -> DataFrame:
    """Left outer join on `on`, which equates the two keys, that spreads the facts of frequent keys over several tasks.

    The facts are counted by key first, so the number of tasks for a key grows
    with its rows and the largest task doesn't; only lookup rows of such keys
    are copied.  A fact's task is chosen by a hash of its own columns, so one
    that runs again deals its rows the same way.
    """
    salt = F.xxhash64(*[F.col(c) for c in facts.columns])
    if facts.isStreaming:
        salted, copied = facts.withColumn("__parts", F.lit(STREAM_PARTS)), lookup.withColumn("__parts", F.lit(STREAM_PARTS))
    else:
        hot = F.broadcast(frequent_keys(facts, key))
        salted = facts.join(hot, F.col(key).eqNullSafe(F.col("__hot")), "left").drop("__hot")
        copied = lookup.join(hot, F.col(lookup_key) == F.col("__hot"), "left").drop("__hot")
    parts = F.coalesce("__parts", F.lit(1)).cast("int")
    salted = salted.withColumn("__salt", F.pmod(salt, parts).cast("int")).drop("__parts")
    copied = copied.withColumn("__copy", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    return salted.join(copied, on & (F.col("__salt") == F.col("__copy")), "left").drop("__salt", "__copy")


def lookup_join(
    facts: DataFrame,
    latest: DataFrame,
    key: str = KEY,
    value: str = NAME,
    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
    size_bytes: int | None = None,
) -> DataFrame:
    """Left outer join of facts to a lookup that is unique per key.

    Output: the fact columns in their order (an existing `value` column is
    replaced), then `value`.  A NULL fact key never matches.  `latest` must
    hold one row per key (see `last_value_per_key`).  The lookup is measured
    first and broadcast only up to `broadcast_bytes`; beyond, or with None
    (not measured), the join is a `salted_join`.  `size_bytes` passes in a
    measurement already taken with `lookup_size_bytes`.
    """
    fact_cols = [c for c in facts.columns if c != value]
    facts = facts.select(*fact_cols)
    right = latest.select(F.col(key).alias("__lk"), F.col(value).alias("__lv"))
    if size_bytes is None and broadcast_bytes is not None:
        size_bytes = lookup_size_bytes(latest, key, value)
    on = F.col(key) == F.col("__lk")
    if broadcast_bytes is not None and size_bytes <= broadcast_bytes:
        joined = facts.join(F.broadcast(right), on, "left")
    else:
        joined = salted_join(facts, right, on, key, "__lk")
    return joined.select(*fact_cols, F.col("__lv").alias(value))


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    key: str = KEY,
    value: str = NAME,
    order: str = ORDER,
    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Reduce the lookup to its current rows, then `lookup_join` the facts to it."""
    latest = last_value_per_key(lookup, key, value, order)
    return lookup_join(facts, latest, key, value, broadcast_bytes)


def refresh_names(
    spark: SparkSession, table: DatedTable, latest: DataFrame, key: str = KEY, value: str = NAME
) -> DataFrame:
    """Give a stored table of enriched rows the names of `latest`, and tell which dates changed.

    Returns, for each date with a row whose name changed, its `detections`, those
    `renamed` and the distinct `locations` among them; NULL equals NULL.  Only
    these dates are written again, so a second call returns no rows.

    What changed is found from the stored dates, ids and names alone, counted
    before they meet the lookup; whole rows are read only for dates to be written.
    """
    names = table.read(spark).groupBy(table.column, key, value).agg(F.count(F.lit(1)).alias("n"))
    compared = names.join(latest.select(key, F.col(value).alias("__new")), key, "left")
    renamed = ~F.col(value).eqNullSafe(F.col("__new"))
    dates = compared.groupBy(table.column).agg(
        F.sum("n").alias("detections"),
        F.sum(F.when(renamed, F.col("n"))).alias("renamed"),
        F.count_distinct(F.when(renamed, F.col(key))).alias("locations"),
    )
    changed = stage(dates.where("renamed > 0"))
    affected = [row[0] for row in changed.select(table.column).collect()]
    if affected:
        size = lookup_size_bytes(latest, key, value)
        named = lookup_join(table.read(spark, affected), latest, key, value, size_bytes=size)
        # Only a broadcast lookup leaves the rows by date, as they were read.
        table.replace(named, gathered=size <= DEFAULT_BROADCAST_BYTES)
    return changed


def lookup_column(facts: DataFrame, latest: DataFrame, key: str = KEY, value: str = NAME) -> DataFrame:
    """Append `value` as a per-row lookup in an id -> name dictionary made from `latest`.

    The dictionary is the hash table of a broadcast join, so the time for a row
    does not grow with the number of ids and the facts are not shuffled.  One
    that is too large for every task is split over tasks, as in `lookup_join`.
    """
    return lookup_join(facts, latest, key, value)


def rebalance(df: DataFrame, n: int = 8, column: str = "timestamp_detected", alike: tuple[str, ...] = ()) -> DataFrame:
    """Spread rows over `n` partitions by the non-negative remainder of an integer column.

    Row `r` lands in partition `pmod(r[column], n)`; rows are unchanged.  A time
    column spreads a location-skewed table evenly because detections of one
    location arrive at many different seconds.

    Each task sorts its rows by the columns `alike` before it deals them out, so
    that rows with equal values travel side by side and compress better.
    """
    if not isinstance(n, int) or n <= 0:
        raise ValueError("n must be a positive integer")
    part: Column = F.pmod(F.col(column).cast("bigint"), F.lit(n)).cast("int")
    return (df.sortWithinPartitions(*alike) if alike else df).repartitionById(n, part)
