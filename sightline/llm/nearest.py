"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are clustered into lists of similar size.  A vector near the boundary of
several clusters is written to each of their lists, so a query needs few lists to
find it.  Every task holds the centroids and a graph that links each to its nearest;
a walk over the graph finds the lists close to a vector.  A query then reads the
lists whose centroid is not much farther than the nearest one, and more where these
hold too few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.parquet import stage

#: Vectors that the centroids are fitted to, chosen by hash: at least so many, and so many for each list.
SAMPLE, SAMPLE_OF_LIST = 20_000, 16
#: The most lists there can be; the driver fits their centroids.
MOST_LISTS = 4096
#: Vectors of a list, while there are fewer lists than the most.
LIST_LENGTH = 256
#: Copies of a vector: lists within this ratio of the nearest centroid's distance, at most so many.
REPLICA_RATIO, REPLICAS = 1.15, 4
#: Lists of a query, likewise; of many lists, at most this share.
QUERY_RATIO, QUERY_LISTS, QUERY_SHARE = 1.6, 48, 0.125
#: Neighbours of a centroid in the graph.
LINKS = 24
#: Rows of a list, and queries of it, that one task compares; more are dealt to several.
BLOCK = 4096
#: Distances that are worked out at a time while the centroids are fitted, so memory doesn't grow with vectors times lists.
DISTANCES = 1 << 22


class CentroidGraph:
    """Centroids with links to their nearest, searched from a fixed start by best-first walk."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        near = np.concatenate(
            [np.argsort(squares, axis=1, kind="stable")[:, 1 : LINKS + 1] for squares in _squares_by_block(centroids, centroids)]
        )
        # Links work both ways, and a ring keeps distant groups connected.
        links = [set(row) for row in near.tolist()]
        for i, row in enumerate(near.tolist()):
            links[i].add((i + 1) % len(centroids))
            for j in row:
                links[j].add(i)
        self.links = [sorted(x - {i}) for i, x in enumerate(links)]

    def search(self, vector: np.ndarray, most: int, ratio: float) -> list[int]:
        """Centroids within `ratio` of the nearest one's distance, nearest first, at most `most`."""
        distance = lambda ids: ((self.centroids[ids] - vector) ** 2).sum(axis=1).tolist()
        starts = sorted({len(self.centroids) * i // 8 for i in range(8)})
        found = dict(zip(starts, distance(starts)))
        waiting = [(d, i) for i, d in found.items()]
        heapify(waiting)
        # The nearest found so far, the farthest of them on top.
        beam = [-d for d in found.values()]
        heapify(beam)
        while waiting:
            d, i = heappop(waiting)
            if len(beam) >= 2 * most + 8 and d > -beam[0]:
                break
            new = [j for j in self.links[i] if j not in found]
            for d, j in zip(distance(new), new) if new else ():
                found[j] = d
                heappush(waiting, (d, j))
                heappush(beam, -d)
                if len(beam) > 2 * most + 8:
                    heappop(beam)
        ordered = sorted(found, key=lambda i: (found[i], i))
        limit = found[ordered[0]] * ratio**2
        return [i for i in ordered[:most] if found[i] <= limit]

    def search_filled(self, vector: np.ndarray, most: int, ratio: float, sizes: np.ndarray, least: int) -> list[int]:
        """As `search`, and the next nearest centroids until `sizes` add up to `least`, or all of them."""
        near = self.search(vector, most, ratio)
        if sizes[near].sum() >= least:
            return near
        order = np.argsort(((self.centroids - vector) ** 2).sum(axis=1), kind="stable")
        needed = np.searchsorted(np.cumsum(sizes[order]), least) + 1
        return sorted({*near, *order[:needed].tolist()})


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)[None]


def _squares_by_block(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of `_squares` in order, at most `DISTANCES` values at a time."""
    step = max(1, DISTANCES // len(b))
    return (_squares(a[start : start + step], b) for start in range(0, len(a), step))


def balanced_centroids(vectors: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means whose crowded clusters push vectors away, so that lists get similar lengths."""
    rng = np.random.default_rng(7)
    centroids = vectors[rng.choice(len(vectors), lists, replace=False)].copy()
    penalty = np.zeros(lists)
    for _ in range(rounds):
        blocks = [((squares + penalty).argmin(axis=1), squares.min(axis=1)) for squares in _squares_by_block(vectors, centroids)]
        nearest, least = (np.concatenate(x) for x in zip(*blocks))
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        empty = sizes == 0
        centroids[~empty] = sums[~empty] / sizes[~empty, None]
        centroids[empty] = vectors[rng.choice(len(vectors), int(empty.sum()))]
        penalty = 0.1 * least.mean() * (sizes / sizes.mean() - 1)
    return centroids


def nearest(vectors: DataFrame, key: str, vector: str, queries, k: int = 20) -> DataFrame:
    """The `k` nearest found of every query row: `query_id`, `rank` from 1, `key`, `score`.

    `queries` is a condition on the rows; all rows but the query's own are
    candidates.  Scores are inner products of the stored vectors in double
    precision, largest first, ties to the smaller key.  Vectors that are NULL,
    empty, zero or hold NULL or non-finite components take no part, nor do rows
    with a NULL key.  The most frequent length counts, of equally frequent ones the
    larger; vectors of another take no part either.

    Equal vectors are searched once: a list holds them as one, with their k + 1
    smallest keys, which is all that any query can return of them.
    """
    spark = vectors.sparkSession
    v = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = F.forall(v, finite) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & valid)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    # The rank limit is applied before the shuffle, so many equal vectors don't meet in one task.
    first = rows.select("id", "vector").distinct().withColumn("r", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)"))
    candidates = stage(first.where(F.col("r") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    n = candidates.count()
    asking = rows.where("asks").select("id", "vector")
    if not n:
        return asking.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))

    lists = max(1, min(MOST_LISTS, ceil(n / LIST_LENGTH)))
    share = min(1.0, max(SAMPLE, SAMPLE_OF_LIST * lists) / n)
    sample = candidates.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("vector").toArrow()
    points = _matrix(sample["vector"]) if len(sample) else np.zeros((1, 1))
    graph = CentroidGraph(balanced_centroids(points, min(lists, len(points))))
    shared = spark.sparkContext.broadcast(graph)

    def lists_of(search):
        @F.pandas_udf("array<int>")
        def near(batch: pd.Series) -> pd.Series:
            return pd.Series([search(shared.value, np.asarray(x, dtype=np.float64)) for x in batch], dtype="object")

        return near(v)

    # Lists longer than a block are dealt to several tasks, and queries go to each of them.
    copies = lists_of(lambda graph, x: graph.search(x, REPLICAS, REPLICA_RATIO))
    posted = stage(candidates.select("vector", "ids", F.posexplode(copies).alias("copy", "list")))
    blocks = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    dealt = posted.join(blocks, "list").select(
        "list", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int").alias("block"), "vector", "ids"
    )
    # Only a vector's first copy counts, so that lists read together hold at least as many candidates as their sizes say.
    sizes = np.zeros(len(graph.centroids), dtype=np.int64)
    for row in posted.where("copy = 0").groupBy("list").agg(F.sum(F.size("ids")).alias("n")).collect():
        sizes[row["list"]] = row["n"]
    most = max(QUERY_LISTS, ceil(QUERY_SHARE * len(graph.centroids)))
    read = lists_of(lambda graph, x: graph.search_filled(x, most, QUERY_RATIO, sizes, k + 1))
    # Equal query vectors ask once, under a number, so that answers don't carry vectors.
    asked = stage(asking.select("vector").distinct().select(F.monotonically_increasing_id().alias("number"), "vector"))
    questions = stage(asked.select("number", "vector", F.explode(read).alias("list")))
    # Each part of a list's queries meets each of its blocks.
    parts = F.broadcast(questions.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    to_all = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    questions = questions.join(parts, "list").join(blocks, "list").select(
        "list", to_all("blocks").alias("block"), F.pmod(F.xxhash64("number"), F.col("parts")).cast("int").alias("part"), "number", "vector"
    )
    dealt = dealt.join(parts, "list").select("list", "block", to_all("parts").alias("part"), "vector", "ids")
    id_type = rows.schema["id"].dataType.simpleString()
    found = (
        questions.groupBy("list", "block", "part")
        .cogroup(dealt.groupBy("list", "block", "part"))
        .applyInArrow(lambda q, c: _compare(q, c, k), f"number bigint, found array<struct<score:double,id:{id_type}>>")
    )
    best = found.select("number", F.inline("found")).distinct()
    ranked = best.withColumn("r", F.expr("row_number() OVER (PARTITION BY number ORDER BY score DESC, id)"))
    answers = stage(
        ranked.where(F.col("r") <= k + 1)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("r"), "id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    return asking.join(asked, "vector").join(answers, "number").select(
        F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x")
    ).select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("x.id").alias(key), F.col("x.score").alias("score"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _compare(asked: pa.Table, listed: pa.Table, k: int) -> pa.Table:
    """For each query vector, the k + 1 best of one block of a list."""
    answered, out_found = [], []
    if asked.num_rows and listed.num_rows:
        q, c, ids = _matrix(asked["vector"]), _matrix(listed["vector"]), listed["ids"].to_pylist()
        for start in range(0, len(q), 256):
            products = q[start : start + 256] @ c.T
            least = np.partition(products, max(0, len(c) - k - 1), axis=1)[:, max(0, len(c) - k - 1)]
            for row, (scores, bound) in enumerate(zip(products, least), start):
                # Equal products may differ in their last bits here, so near ties are computed again, each in the same order.
                near = np.flatnonzero(scores >= bound - 1e-9 * max(1.0, abs(bound)))
                exact = (c[near] * q[row]).sum(axis=1)
                pairs = sorted((-s, i) for s, j in zip(exact.tolist(), near.tolist()) for i in ids[j])[: k + 1]
                answered.append(row)
                out_found.append([{"score": -s, "id": i} for s, i in pairs])
    return pa.table({"number": asked["number"].take(pa.array(answered, pa.int64())), "found": pa.array(out_found, _found_type(listed))})


def _found_type(listed: pa.Table) -> pa.DataType:
    return pa.list_(pa.struct([("score", pa.float64()), ("id", listed.schema.field("ids").type.value_type)]))
