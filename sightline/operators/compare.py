"""Row-by-row comparison of two tables with the same columns.

Rows are equal when every column is equal, NULL equal to NULL.  Columns of
the second table are matched to the first by position, as in SQL set
operations.  Every operator is one shuffle on all columns, so no single key
(such as a hot location) concentrates the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _aligned(a: DataFrame, b: DataFrame) -> DataFrame:
    if len(a.columns) != len(b.columns):
        raise ValueError(
            f"cannot compare tables with different column sets: {a.columns} vs {b.columns}"
        )
    return b.toDF(*a.columns)


def _sides(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of both tables, with the sides that hold them (`in_a`, `in_b`), in one shuffle."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(True).alias("__a")).unionByName(_aligned(a, b).select(*cols, F.lit(False).alias("__a")))
    return tagged.groupBy(*cols).agg(F.bool_or("__a").alias("in_a"), F.bool_or(~F.col("__a")).alias("in_b"))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of `a` with no equal row in `b` (SQL EXCEPT DISTINCT)."""
    return _sides(a, b).where("in_a AND NOT in_b").select(*a.columns)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of `a`, repeats kept, that have no equal row in `b`.

    Neither EXCEPT DISTINCT nor EXCEPT ALL: an `a` row with any equal `b` row
    goes with all its copies.  `b` is reduced to distinct rows before the
    null-safe anti join.
    """
    b2 = _aligned(a, b).distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b2[c]) for c in a.columns])
    return a.join(b2, cond, "left_anti")


def reconcile(a: DataFrame, b: DataFrame, count_a: str = "count_a", count_b: str = "count_b") -> DataFrame:
    """Every distinct row whose number of copies differs between `a` and `b`, with both counts.

    Both sides are tagged and unioned, then grouped once on all columns (with
    partial aggregation before the shuffle).  Empty exactly when the two
    tables are equal as multisets.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        _aligned(a, b).select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    counts = tagged.groupBy(*cols).agg(
        F.sum("__a").cast("bigint").alias(count_a), F.sum("__b").cast("bigint").alias(count_b)
    )
    return counts.where(F.col(count_a) != F.col(count_b))


def assert_reconciled(a: DataFrame, b: DataFrame, what: str = "tables") -> None:
    """Raise `AssertionError` unless `a` and `b` are equal as multisets."""
    diff = reconcile(a, b)
    if not diff.isEmpty():
        sample = diff.limit(5).collect()
        raise AssertionError(f"{what} differ; first differing rows: {sample}")


def symmetric_difference_count(a: DataFrame, b: DataFrame, name: str = "diff_count") -> DataFrame:
    """One row: distinct rows present on exactly one side (multiplicity ignored)."""
    sides = _sides(a, b)
    return sides.agg(F.count_if(F.col("in_a") != F.col("in_b")).cast("bigint").alias(name))
