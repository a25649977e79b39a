"""The trie of all conversation openings, with sizes and savings of every node.

A node is a distinct sequence of first turns.  Its id is the exclusive-or of hashes of
its turns and their places, so that the ids along a conversation are running values.
Conversations are grouped by blocks of several turns first: where all that share what
came before go on with the same block, its turns have the same members and need no
grouping of their own.  Only turns of blocks where siblings part are grouped one by one.

A node is named by its smallest member and its depth.  A conversation owns the nodes
that it is the smallest member of, always the last ones of its path, so sums over a
subtree are sums over the members of what each has from the node on.

Nothing gathers a whole conversation: long ones are cut into segments, whose running
values are carried on, and nodes with a large share of all turns are looked up by
broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.parquet import stage

#: Turns of a block, and blocks of a segment.
BLOCK, SEGMENT = 4, 1024
#: Nodes with at least this share of all turns are looked up by broadcast; there can't be more than one for each share.
SHARE = 1 / 1024
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids joined in one row before they are digested.
JOINED = 1000


def numbered_turns(conversations: DataFrame, key: str, order: Column, role: Column, text: Column) -> DataFrame:
    """Each turn's `conversation`, `position` from 0, hashes `a` and `b` of its role and text, and `words` of its text.

    Turns go by `order`, NULL first, equal ones by their hashes.  A NULL role or
    text counts as empty.  Rows without a conversation are left out.

    Rows are sorted over all tasks and counted in each; the counts of a
    conversation that goes on in the next task are carried over.
    """
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    turns = stage(
        conversations.where(F.col(key).isNotNull()).select(
            F.col(key).alias("conversation"),
            order.alias("turn"),
            F.xxhash64(F.lit(1), *said).alias("a"),
            F.xxhash64(F.lit(2), *said).alias("b"),
            F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
            F.monotonically_increasing_id().alias("number"),
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, held = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("conversation").to_numpy(zero_copy_only=False)
            first = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
            place = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
            if keys[0] == last:
                place[: first[1] if len(first) > 1 else None] += held
            last, held = keys[-1], int(place[-1]) + 1
            columns = [batch.column(c) for c in ("conversation", "a", "b", "words")]
            columns += [pa.array(place), pa.array(np.full(len(keys), part, dtype=np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["conversation", "a", "b", "words", "place", "part"])

    kind = turns.schema["conversation"].dataType.simpleString()
    counted = stage(
        turns.orderBy("conversation", "turn", "a", "b", "number")
        .select("conversation", "a", "b", "words")
        .mapInArrow(count, f"conversation {kind}, a bigint, b bigint, words bigint, place bigint, part int")
    )
    # One row for each task: the rows of its last conversation so far, which its first one may go on.
    edges = counted.groupBy("part").agg(
        F.min("conversation").alias("first"), F.max(F.struct("conversation", "place")).alias("last")
    )
    so_far = F.sum(F.col("last.place") + 1).over(Window.partitionBy("last.conversation").orderBy("part"))
    before = F.lag(F.struct("last.conversation", "n")).over(Window.orderBy("part"))
    carried = edges.withColumn("n", so_far).select("part", F.col("first").alias("conversation"), before.alias("before"))
    carried = carried.where("before.conversation = conversation").select("part", "conversation", "before.n")
    return counted.join(F.broadcast(carried), ["part", "conversation"], "left").select(
        "conversation", (F.col("place") + F.coalesce("n", F.lit(0))).alias("position"), "a", "b", "words"
    )


def _running(rows: DataFrame, values: list[str], fold: Callable[[str], Column], add: Callable, forward: bool) -> DataFrame:
    """`rows` with each value replaced by its fold over the conversation's turns up to this one, or else from this one on."""
    order = F.asc if forward else F.desc
    segment = ["conversation", "segment"]
    inside = Window.partitionBy(*segment).orderBy(order("depth")).rowsBetween(Window.unboundedPreceding, 0)
    others = Window.partitionBy("conversation").orderBy(order("segment")).rowsBetween(Window.unboundedPreceding, -1)
    folded = rows.groupBy(*segment).agg(*(fold(v).alias(v) for v in values))
    carried = folded.select(*segment, *(fold(v).over(others).alias(f"carried_{v}") for v in values))
    # Only conversations of several segments have anything to carry.
    carried = carried.where(F.col(f"carried_{values[0]}").isNotNull())
    rows = rows.withColumns({v: fold(v).over(inside) for v in values}).join(carried, segment, "left")
    totals = {v: add(F.col(v), F.coalesce(f"carried_{v}", F.lit(0))) for v in values}
    return rows.withColumns(totals).drop(*(f"carried_{v}" for v in values))


def _looked_up(rows: DataFrame, table: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join with a table that says in `n` how many rows each of its keys has."""
    frequent = F.col("n") >= total * SHARE
    few = F.broadcast(table.where(frequent))
    rare = rows.join(few.select(*on), on, "left_anti").join(table.where(~frequent), on)
    return rows.join(few, on).unionByName(rare)


def _members(turns: DataFrame) -> DataFrame:
    """`conversation`, `segment`, `depth` and `words` of every turn, the members `n` of its node and their `least`.

    Depth 0 is the root, which every conversation has.
    """
    starts = turns.groupBy("conversation").agg(*(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words")))
    place = F.col("position") + 1
    said = turns.where("position IS NOT NULL").select(
        "conversation", place.alias("depth"), F.xxhash64(place, "a", "b").alias("a"), F.xxhash64("b", "a", place).alias("b"), "words"
    )
    block = F.floor((F.col("depth") + BLOCK - 1) / BLOCK)
    rows = said.unionByName(starts).withColumn("block", block).withColumn("segment", F.floor(F.col("block") / SEGMENT))
    paths = _running(rows.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), ["a", "b"], F.bit_xor, Column.bitwiseXOR, True)
    # The ids before a conversation's block and at its end.
    whole = Window.partitionBy("conversation", "segment", "block").orderBy("depth")
    whole = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = F.struct(*(F.first(F.col(c).bitwiseXOR(F.col(f"own_{c}"))).over(whole).alias(c) for c in "ab"))
    end = F.struct(*(F.last(c).over(whole).alias(c) for c in "ab"))
    paths = stage(
        paths.select("conversation", "segment", "block", "depth", "words", "a", "b", start.alias("start"), end.alias("end"))
    )
    total = paths.count()

    first = F.col("depth") == F.greatest((F.col("block") - 1) * BLOCK + 1, F.lit(0))
    siblings = stage(
        paths.where(first).groupBy("block", "start").agg(
            F.count(F.lit(1)).alias("n"), F.min("conversation").alias("least"), (F.min("end") == F.max("end")).alias("alike")
        )
    )
    placed = stage(_looked_up(paths.drop("end"), siblings, ["block", "start"], total))
    columns = ["conversation", "segment", "depth", "words", "n", "least"]
    parting = placed.where(~F.col("alike")).select("conversation", "segment", "depth", "words", "a", "b")
    node = ["depth", "a", "b"]
    nodes = stage(parting.groupBy(*node).agg(F.count(F.lit(1)).alias("n"), F.min("conversation").alias("least")))
    return placed.where("alike").select(*columns).unionByName(_looked_up(parting, nodes, node, total).select(*columns))


def _digests(ends: DataFrame) -> DataFrame:
    """`node` and the SHA-256 of its conversations, in order and joined by commas.

    Ids are sorted over all tasks and joined JOINED at a time; the digest of a
    node then takes these pieces in order and holds one at a time.
    """
    pieces = (
        ends.repartitionByRange("node", "conversation")
        .sortWithinPartitions("node", "conversation")
        .groupBy("node", F.floor(F.monotonically_increasing_id() / JOINED))
        .agg(F.sort_array(F.collect_list("conversation")).alias("ids"))
        .select("node", F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    held.update(b",")
                else:
                    if held:
                        done.append((node, held.hexdigest()))
                    node, held = own, hashlib.sha256()
                held.update(ids.encode())
            kind = batch.schema.field("node").type
            yield pa.record_batch({"node": pa.array([n for n, _ in done], kind), "ends": pa.array([d for _, d in done], pa.string())})
        if held:
            yield pa.record_batch({"node": pa.array([node], kind), "ends": pa.array([held.hexdigest()])})

    kind = ends.schema["node"].dataType.simpleString()
    ordered = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return ordered.mapInArrow(digest, f"node {kind}, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    `turns` is as `numbered_turns` gives it; a row without a position says only
    that its conversation exists.  Two turns are the same if both hashes are.

    Returns `conversation` (the smallest that starts with the sequence), `depth`
    (its turns), `parent` (the smallest one of the node above, NULL for the
    root), `n_convs` (conversations that start with it), `n_children`,
    `n_leaves` (nodes without children in its subtree, itself included),
    `saved_tokens` (words that storing the subtree's turns once for each node
    saves) and `ends` (SHA-256 of the conversations that end here, in order and
    joined by commas).  No conversations give no rows.
    """
    rows = stage(_members(turns))
    shared = F.col("least") != F.col("conversation")
    paths = rows.groupBy("conversation").agg(
        F.max("depth").alias("length"),
        F.max_by(F.struct("least", "depth"), "depth").alias("last"),
        # Of its path, a conversation shares the first nodes with smaller ones and owns the rest.
        F.count_if(shared).alias("shared"),
        F.max_by("least", F.when(shared, F.col("depth"))).alias("above"),
        F.max_by("n", "depth").alias("together"),
    )
    paths = stage(paths)
    digests = _digests(paths.select(F.col("last").alias("node"), "conversation"))
    ending = paths.groupBy(F.col("last").alias("node")).agg(F.count(F.lit(1)).alias("ending"))
    at_end = F.col("node") == F.struct(F.col("conversation").alias("least"), F.col("length").alias("depth"))
    leaf = F.coalesce(F.col("ending") == F.col("together"), F.lit(False)).cast("long")
    paths = paths.join(ending, at_end, "left").select("conversation", "length", "shared", "above", leaf.alias("leaf"))
    last_segment = F.floor(F.floor((F.col("length") + BLOCK - 1) / BLOCK) / SEGMENT)
    paths = paths.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), last_segment)))

    saved = rows.withColumn("words", F.when(shared, F.col("words")).otherwise(0))
    saved = _running(saved, ["words"], F.sum, Column.__add__, False).join(paths, ["conversation", "segment"])
    owned = F.col("depth") >= F.col("shared")
    nodes = saved.groupBy(F.struct("least", "depth").alias("node")).agg(
        F.max(F.when(owned & (F.col("depth") == F.col("shared")), F.col("above")).when(owned, F.col("conversation"))).alias("parent"),
        F.first("n").alias("n_convs"),
        F.count_if((F.col("depth") + 1 >= F.col("shared")) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("words").alias("saved_tokens"),
    )
    return nodes.join(digests, "node", "left").select(
        F.col("node.least").alias("conversation"),
        "node.depth",
        "parent",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends"),
    )
