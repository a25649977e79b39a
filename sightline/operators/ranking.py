"""Counting and ranking: counts per key, global order, positions and top N.

Ties are always broken by the key in ascending UTF-8 byte order with NULL
last, so every cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.parquet import stage


def check_n(n) -> int:
    """Validate a row-count parameter: a non-negative integer."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"N must be a non-negative integer, got {n!r}")
    return n


def count_by_key(df: DataFrame, key: str | list[str] = "item_name") -> DataFrame:
    """Rows per exact key value; NULL is its own group.  Partial then final aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_order(count: str = "count", key: str | list[str] = "item_name") -> list[Column]:
    """Sort order: count descending, then key ascending with NULL last."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(count).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def sort_by_count(counts: DataFrame, count: str = "count", key: str | list[str] = "item_name") -> DataFrame:
    """Global sort by count, largest first (range-partitioned, no single-task sort)."""
    return counts.orderBy(*count_order(count, key))


def top_n(counts: DataFrame, n: int, count: str = "count", key: str | list[str] = "item_name") -> DataFrame:
    """The first `n` rows of `sort_by_count`; plans as a per-partition top-k then a merge."""
    n = check_n(n)
    return counts.orderBy(*count_order(count, key)).limit(n)


def top_items(df: DataFrame, n: int = 3, key: str = "item_name") -> DataFrame:
    """The `n` most frequent values of `key` as (key, count)."""
    return top_n(count_by_key(df, key), n, "count", key)


def with_position(
    counts: DataFrame, count: str = "count", key: str | list[str] = "item_name", name: str = "position"
) -> DataFrame:
    """Number rows 0, 1, 2, ... in count order; tied rows get different numbers.

    The range-partitioned sort is written once with every row's partition and
    place in it; the row counts of the earlier partitions (one row for each
    partition, joined by broadcast) then give the position.
    """
    # The id of a row holds its partition in the upper and its place there in the lower 33 bits.
    ordered = stage(counts.orderBy(*count_order(count, key)).withColumn("__id", F.monotonically_increasing_id()))
    part, place = F.shiftright("__id", 33), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    return ordered.join(F.broadcast(offsets), part == F.col("__part")).select(
        *counts.columns, (F.col("__before") + place).alias(name)
    )


def filter_by_position(
    counts: DataFrame, n: int, count: str = "count", key: str | list[str] = "item_name", name: str = "position"
) -> DataFrame:
    """Rows whose 0-based position in count order is below `n`, with that position.

    The cut is taken first as a top-k (no global numbering of every row),
    then only the `n` kept rows are numbered.
    """
    n = check_n(n)
    top = counts.orderBy(*count_order(count, key)).limit(n)
    w = Window.orderBy(*count_order(count, key))
    return top.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))


def top_with_ties(counts: DataFrame, n: int, count: str = "count", key: str = "item_name") -> DataFrame:
    """Rows whose count is among the `n` highest distinct count values, with their dense rank.

    The `n` highest distinct counts are found with a top-k and numbered 1..n
    (an `n`-row table); every row joins its rank from that table by
    broadcast, so no window or single task ever spans the tied rows.
    """
    n = check_n(n)
    if n == 0:
        return counts.where(F.lit(False)).select(key, count, F.lit(0).alias("rank"))
    levels = counts.select(count).where(F.col(count).isNotNull()).distinct().orderBy(F.col(count).desc()).limit(n)
    ranked = levels.select(
        F.col(count).alias("__level"), F.row_number().over(Window.orderBy(F.col(count).desc())).alias("rank")
    )
    kept = counts.join(F.broadcast(ranked), F.col(count) == F.col("__level"))
    return kept.select(key, count, F.col("rank").cast("int").alias("rank"))


def top_per_group(
    counts: DataFrame,
    group: str | list[str],
    n: int,
    count: str = "count",
    key: str | list[str] = "item_name",
    name: str = "rank",
) -> DataFrame:
    """The `n` highest-count rows of each group, ranked 1..n (ties by key ascending, NULL last).

    A `row_number() <= n` filter, which Spark plans with a per-task group
    limit before the shuffle, so each group ships at most `n` rows per task.
    """
    n = check_n(n)
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*count_order(count, key))
    return (
        counts.withColumn(name, F.row_number().over(w))
        .where(F.col(name) <= n)
        .withColumn(name, F.col(name).cast("int"))
    )
