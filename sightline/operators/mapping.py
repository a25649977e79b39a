"""The location id -> name mapping over time: snapshot, change feed, history.

The snapshot repeats ids and its largest-`seq` row per id is current.  The
change feed carries inserts, updates and deletes ordered by `change_lsn`;
replayed rows repeat a `change_lsn` and count once.  For the final mapping
only the last change of each id matters, so it is one aggregate per id, never
a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.labels import fold_label_column
from sightline.functions.time import epoch_to_timestamp
from sightline.operators.enrich import DEFAULT_BROADCAST_BYTES, last_value_per_key, lookup_size_bytes, salted_join
from sightline.schemas import KEY, NAME
from sightline.sources.parquet import stage

LSN = "change_lsn"

# Versions of one id that every detection of it is compared with; ids with more have them split by time.
VERSIONS_AT_ONCE = 16


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_lsn (replays are identical rows)."""
    return changes.dropDuplicates([LSN])


def last_change_per_key(changes: DataFrame) -> DataFrame:
    """Per id, the op, name and lsn of its change with the largest change_lsn."""
    last = F.max_by(F.struct(F.col("op"), F.col(NAME), F.col(LSN)), F.col(LSN))
    return (
        changes.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(last.alias("c"))
        .select(KEY, F.col("c.op").alias("op"), F.col(f"c.{NAME}").alias("change_name"), F.col(f"c.{LSN}").alias(LSN))
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Mapping after applying `changes` to `current` (one row per id) in change_lsn order.

    An insert or update sets the name (NULL allowed) and adds the id if
    absent; a delete removes it.  Because each change overwrites the whole
    state of its id, the last change per id decides, which also makes the
    result independent of file order and idempotent under replays.
    """
    last = last_change_per_key(changes)
    merged = current.select(KEY, F.col(NAME).alias("old")).join(last, KEY, "full_outer")
    present = F.col("op").isNull() | (F.col("op") != "delete")
    name = F.when(F.col("op").isNull(), F.col("old")).otherwise(F.col("change_name"))
    return merged.where(present).select(KEY, name.alias(NAME))


def location_mapping_upsert(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """Current id -> name mapping: snapshot's current rows with the change feed applied."""
    return apply_changes(last_value_per_key(locations), changes)


def mapping_diff(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids whose state the change feed altered: added, removed or renamed (NULL-safe)."""
    before = last_value_per_key(locations).select(KEY, F.col(NAME).alias("old_name"), F.lit(True).alias("b"))
    after = location_mapping_upsert(locations, changes).select(
        KEY, F.col(NAME).alias("new_name"), F.lit(True).alias("a")
    )
    both = before.join(after, KEY, "full_outer")
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return both.select(KEY, change.alias("change"), "old_name", "new_name").where(F.col("change").isNotNull())


def location_mapping_history(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every id's name as a validity interval.

    The snapshot gives each id a first version (valid_from and change_lsn
    NULL); every insert or update starts a version; a version ends at the next
    change of any kind to its id (NULL if none).  The window is per id over its
    changes only, whose number is small however many detections an id has.
    """
    ch = distinct_changes(changes).where(F.col(KEY).isNotNull()).select(KEY, LSN, "op", NAME, "changed_at")
    snap = last_value_per_key(locations).select(
        KEY,
        F.lit(None).cast("bigint").alias(LSN),
        F.lit("snapshot").alias("op"),
        NAME,
        F.lit(None).cast("timestamp").alias("changed_at"),
    )
    events = snap.unionByName(ch)
    # The snapshot version sorts first (NULL lsn), then changes by lsn.
    w = Window.partitionBy(KEY).orderBy(F.col(LSN).asc_nulls_first())
    versions = events.withColumn("valid_to", F.lead("changed_at").over(w))
    return versions.where(F.col("op") != "delete").select(
        KEY, LSN, NAME, F.col("changed_at").alias("valid_from"), "valid_to"
    )


def names_by_time(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """Names of every id as intervals of time, however change numbers and change times are ordered.

    At any instant the change with the largest change_lsn among those made until
    then decides, and the snapshot's name before all changes.  Instants at which
    an id is deleted lie in no interval.
    """
    state = lambda lsn, op, name: F.struct(lsn.alias(LSN), op.alias("op"), name.alias(NAME)).alias("state")
    first = last_value_per_key(locations).select(
        KEY, F.lit(None).cast("timestamp").alias("changed_at"), state(F.lit(None).cast("bigint"), F.lit("snapshot"), F.col(NAME))
    )
    later = changes.where(F.col(KEY).isNotNull()).select(KEY, "changed_at", state(F.col(LSN), F.col("op"), F.col(NAME)))
    at_once = first.unionByName(later).groupBy(KEY, "changed_at").agg(F.max("state").alias("state"))
    in_time = Window.partitionBy(KEY).orderBy(F.col("changed_at").asc_nulls_first())
    versions = at_once.select(
        KEY,
        F.max("state").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("state"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_time).alias("valid_to"),
    )
    return versions.where(F.col("state.op") != "delete").select(KEY, f"state.{NAME}", "valid_from", "valid_to")


def enrich_as_of(
    detections: DataFrame,
    history: DataFrame,
    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Each detection with the name of its id's version valid at its detection time.

    An equi-join on the id with the validity interval as an extra condition;
    versions of one id do not overlap, so at most one matches and the left
    outer join keeps every detection exactly once.  The history is broadcast
    when its measured size is below `broadcast_bytes`; otherwise the join
    spreads every id over several tasks.

    The time of an id with many versions is cut into as many slices, and a
    detection meets only the versions of its slice, so its cost does not grow
    with the number of versions.
    """
    h = history.select(
        F.col(KEY).alias("__k"), F.col(NAME).alias("__n"), F.col("valid_from").alias("__f"), F.col("valid_to").alias("__t")
    )
    h = stage(h.where(F.coalesce(F.col("__f") < F.col("__t"), F.lit(True))))
    small = broadcast_bytes is not None and lookup_size_bytes(h, "__k", "__n") * 2 <= broadcast_bytes
    t = epoch_to_timestamp("timestamp_detected")
    cond = (
        (F.col(KEY) == F.col("__k"))
        & (F.col("__slice") == F.col("__part"))
        & (F.col("__f").isNull() | (F.col("__f") <= t))
        & (F.col("__t").isNull() | (t < F.col("__t")))
    )
    cols = [c for c in detections.columns if c != NAME]
    sliced = F.broadcast(
        h.groupBy(F.col("__k").alias("__id"))
        .agg(F.count(F.lit(1)).alias("__versions"), F.min("__f").alias("__first"), F.max("__f").alias("__last"))
        .where(F.col("__versions") > VERSIONS_AT_ONCE)
    )
    facts = detections.join(sliced, F.col(KEY) == F.col("__id"), "left").select(*cols, _slice(t).alias("__slice"))
    parts = F.sequence(_slice(F.col("__f")), _slice(F.coalesce("__t", "__last")))
    h = h.join(sliced, F.col("__k") == F.col("__id"), "left").select("__k", "__n", "__f", "__t", F.explode(parts).alias("__part"))
    joined = facts.join(F.broadcast(h), cond, "left") if small else salted_join(facts, h, cond, KEY, "__k")
    return joined.select(*cols, F.col("__n").alias(NAME))


def _slice(time: Column) -> Column:
    """Number of the slice, of as many as `__versions` between `__first` and `__last`, that holds a time; 0 for ids without slices.

    Times before the first slice, and NULL, count to it, and times after the last one to that.
    """
    first, last = F.unix_micros("__first"), F.unix_micros("__last")
    since = F.least(F.greatest(F.unix_micros(time), first), last) - first
    return F.coalesce(F.floor(since / ((last - first) / F.col("__versions") + 1)), F.lit(0))


def lookup_key_conflicts(locations: DataFrame) -> DataFrame:
    """Ids whose snapshot rows carry more than one distinct name (exact comparison)."""
    per_name = locations.groupBy(KEY, NAME).agg(
        F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq")
    )
    return (
        per_name.groupBy(KEY)
        .agg(
            F.sum("n").cast("bigint").alias("snapshot_rows"),
            F.count(F.lit(1)).alias("distinct_names"),
            F.max_by(F.col(NAME), F.col("last_seq")).alias("current_name"),
        )
        .where(F.col("distinct_names") > 1)
    )


def unmapped_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Ids that detections report but the snapshot lacks, with rows and distinct cameras.

    Detections are reduced to (id, camera) counts before the anti join, so the
    join works on a small table whatever the size of either input.
    """
    pairs = detections.groupBy(KEY, "video_camera_oid").agg(F.count(F.lit(1)).alias("n"))
    known = locations.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    unknown = pairs.join(known, KEY, "left_anti")
    return unknown.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("detections"), F.count(F.lit(1)).alias("cameras")
    )



def location_name_variants(locations: DataFrame) -> DataFrame:
    """Spellings of one name under one id that differ only in case, white space or Unicode form.

    One row per (id, folded name, exact spelling) where the id's snapshot rows
    carry at least two spellings folding to the same name: the spelling, its
    snapshot rows, the number of spellings in its group and whether it is the
    id's current name.  Snapshot rows are first reduced to one row per exact
    (id, name), so only distinct spellings reach the Python folding function
    and the per-(id, folded name) window sees a handful of rows.
    """
    per_name = (
        locations.where(F.col(KEY).isNotNull())
        .groupBy(KEY, NAME)
        .agg(F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last_seq"))
    )
    current = per_name.groupBy(KEY).agg(F.max("last_seq").alias("current_seq"))
    keyed = per_name.withColumn("name_key", fold_label_column(F.col(NAME)))
    spellings = F.count(F.lit(1)).over(Window.partitionBy(KEY, "name_key"))
    grouped = keyed.withColumn("spellings", spellings).where(F.col("spellings") >= 2)
    return grouped.join(current, KEY).select(
        KEY,
        "name_key",
        NAME,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("spellings").cast("bigint").alias("spellings"),
        (F.col("last_seq") == F.col("current_seq")).alias("is_current"),
    )
