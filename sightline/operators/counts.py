"""Detection counts by time, location and item, and reports built from them.

Every report starts with a partial-then-final aggregate over the detections,
which shrinks the data to one row per group before anything else (windows,
joins to the lookup, rollups, pivots) touches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.labels import fold_label_column
from sightline.functions.time import (
    SECONDS_PER_HOUR,
    epoch_floor,
    epoch_to_utc_date,
)
from sightline.operators import ranking
from sightline.operators.enrich import last_value_per_key, lookup_join
from sightline.schemas import KEY, NAME

ITEM = "item_name"
CAMERA = "video_camera_oid"
TIME = "timestamp_detected"


def hourly_item_counts(detections: DataFrame) -> DataFrame:
    """Rows per (UTC hour start of the detection time, item_name)."""
    return (
        detections.groupBy(epoch_floor(TIME, SECONDS_PER_HOUR).alias("h"), ITEM)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.timestamp_seconds("h").alias("hour"), ITEM, "count")
    )


def daily_location_counts(detections: DataFrame) -> DataFrame:
    """Per (UTC detection date, location id): rows and distinct cameras.

    Counted per (date, location, camera) first, so a hot location's rows are
    spread over tasks by camera before the per-location step.
    """
    keyed = detections.select(epoch_to_utc_date(TIME).alias("detection_date"), KEY, CAMERA)
    per_camera = keyed.groupBy("detection_date", KEY, CAMERA).agg(F.count(F.lit(1)).alias("n"))
    return per_camera.groupBy("detection_date", KEY).agg(
        F.sum("n").cast("bigint").alias("detections"), F.count(F.lit(1)).alias("cameras")
    )


def rolling_item_counts(detections: DataFrame, width_hours: int = 24) -> DataFrame:
    """Rows per item in windows of `width_hours` hours starting at every whole UTC hour.

    Hourly counts are computed first; each (hour, item) count is then added to
    the `width_hours` windows that contain that hour, so the fan-out applies to
    the small hourly table, never to raw rows.
    """
    hourly = detections.groupBy(epoch_floor(TIME, SECONDS_PER_HOUR).alias("h"), ITEM).agg(
        F.count(F.lit(1)).alias("n")
    )
    offsets = F.sequence(F.lit(0), F.lit(width_hours - 1))
    fanned = hourly.select("h", ITEM, "n", F.explode(offsets).alias("k")).select(
        (F.col("h") - F.col("k").cast("bigint") * SECONDS_PER_HOUR).alias("ws"), ITEM, "n"
    )
    return fanned.groupBy("ws", ITEM).agg(F.sum("n").cast("bigint").alias("count")).select(
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + width_hours * SECONDS_PER_HOUR).alias("window_end"),
        ITEM,
        "count",
    )


def item_share_by_location(detections: DataFrame) -> DataFrame:
    """Per (location id, item): rows and their share of the location's rows."""
    pairs = detections.groupBy(KEY, ITEM).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(KEY))
    return pairs.withColumn("share", (F.col("count") / total).cast("double"))


def location_skew_report(detections: DataFrame) -> DataFrame:
    """Every location id by rows, largest first: rows, share of all rows and 1-based rank.

    The rank comes from the distributed numbering in `ranking.with_position`;
    the total is a scalar subquery over the per-location counts.
    """
    counts = ranking.count_by_key(detections, KEY).withColumnRenamed("count", "detections")
    total = counts.agg(F.sum("detections")).scalar()
    ranked = ranking.with_position(counts, "detections", KEY, "position")
    return ranked.select(
        KEY,
        "detections",
        (F.col("detections") / total).cast("double").alias("share"),
        (F.col("position") + 1).cast("bigint").alias("rank"),
    )


def location_item_counts(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows per (current location name, item).

    Detections are counted per (location id, item) before the lookup join, so
    the join sees one row per pair instead of one per detection and no fact
    row is shipped for the hot ids.  Ids sharing a name merge in the second
    aggregate; an unknown id gives the NULL name group.
    """
    pairs = detections.groupBy(KEY, ITEM).agg(F.count(F.lit(1)).alias("n"))
    named = lookup_join(pairs, last_value_per_key(locations))
    return named.groupBy(NAME, ITEM).agg(F.sum("n").cast("bigint").alias("count"))


def item_location_rollup(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Counts per (name, item) (level 0), per name (level 1) and overall (level 2).

    The rollup runs on the per-(name, item) counts, not on the detections.
    """
    pairs = location_item_counts(detections, locations)
    rolled = pairs.rollup(NAME, ITEM).agg(
        F.sum("count").cast("bigint").alias("count"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), NAME, ITEM, "count")


def location_item_pivot(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per current location name, one count column per exact item label.

    Columns after geographical_location are the labels in ascending order;
    a missing combination is 0.  The label list is read from the per-(name,
    item) counts, as any pivot must know its output columns.
    """
    pairs = location_item_counts(detections, locations)
    labels = [r[0] for r in pairs.select(ITEM).distinct().orderBy(ITEM).collect()]
    wide = pairs.groupBy(NAME).pivot(ITEM, labels).agg(F.first("count"))
    # Spark resolves names case-insensitively, so labels differing only in
    # case get a numeric suffix; columns are renamed by position first.
    names = unique_column_names(labels, taken={NAME.lower()})
    wide = wide.toDF(NAME, *names)
    return wide.select(
        NAME, *[F.coalesce(F.col(_quote(x)), F.lit(0)).cast("bigint").alias(x) for x in names]
    )


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_names(labels: list[str], taken: set[str] | None = None) -> list[str]:
    """Labels as column names, unique without regard to case (later clashes get `~2`, `~3`, ...)."""
    seen = set(taken or ())
    out = []
    for label in labels:
        name, k = label, 1
        while name.lower() in seen:
            k += 1
            name = f"{label}~{k}"
        seen.add(name.lower())
        out.append(name)
    return out


def normalized_item_counts(detections: DataFrame) -> DataFrame:
    """Rows per folded label (see `fold_label`) and the number of raw labels folded into it.

    Exact labels are counted first; only the distinct labels pass through the
    Python folding function, then the folded keys are summed.
    """
    exact = ranking.count_by_key(detections, ITEM)
    folded = exact.select(fold_label_column(F.col(ITEM)).alias("item_key"), "count")
    return folded.groupBy("item_key").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("variants")
    )


def approx_top_items(detections: DataFrame, n: int = 3, max_items: int = 10000) -> DataFrame:
    """The `n` most frequent labels with estimated counts, in bounded memory.

    `approx_top_k` keeps a frequent-items sketch of at most `max_items`
    entries per task and merges the sketches; the full label set is never
    grouped.  Ties in the estimate are broken by label.
    """
    n = ranking.check_n(n)
    if n == 0:
        return detections.sparkSession.createDataFrame([], "item_name string, count bigint")
    top = detections.agg(F.expr(f"approx_top_k({ITEM}, {n}, {max_items})").alias("top"))
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(ITEM), F.col("e.count").cast("bigint").alias("count")
    )
