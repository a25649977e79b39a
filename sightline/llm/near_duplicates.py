"""Near-duplicate documents by 64-bit similarity hashes.

Equal fingerprints are joined first.  The distinct ones are then compared
exactly: of two that differ in at most r bits, cut into r + e fields, e fields are
equal, so the values of every e fields make the groups to compare.  The more
fingerprints there are, the larger e is, which keeps the groups small.

A group is cut into tiles by population count.  Two fingerprints whose population
counts differ by more than r can't be near, so only tiles that come so close are paired;
each pair is compared as a whole with exclusive-or and bit counts.  Only links that join
two unlinked sets leave a task, so a group of n near copies gives at most n - 1 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sightline.sources.parquet import stage

BITS = 64
HASH_SEED = 42
#: Fingerprints of one tile; a task compares two tiles at a time.
TILE = 8192
#: Fields of which a group's fingerprints are equal, at most.
MOST_EQUAL = 4
#: Rows of a tile that are compared at once.
ROWS = 256
_LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes (none: 0)."""
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[start : start + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Similarity hash (bigint) of each whole text over its word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; NULL and blank texts give 0.
    """

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        values = np.zeros(len(texts), dtype=np.uint64)
        for k, t in enumerate(texts):
            words = t.translate(_LOWER).split()
            if not words:
                continue
            n = min(shingle_words, len(words))
            shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
            values[k] = majority_bits(hashes)
        return pd.Series(values.view(np.int64))

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs within `radius` bits that connect all that such pairs connect, without cycles."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    sets = np.arange(len(values))
    links = []
    for start in range(0, len(values), ROWS):
        rows = values[start : start + ROWS]
        # Sorted by population count: all that follows `end` differs in more than `radius` bits.
        end = np.searchsorted(counts, counts[start + len(rows) - 1] + radius, side="right")
        near = np.bitwise_count(rows[:, None] ^ values[None, start:end]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            others = start + np.flatnonzero(near[i])
            joined, first = np.unique(sets[others], return_index=True)
            if len(joined) > 1:
                own = sets[start + i]
                links += [(int(rows[i]), int(values[others[f]])) for s, f in zip(joined, first) if s != own]
                sets[np.isin(sets, joined)] = joined[0]
    return links


def field_masks(fingerprints: int, radius: int) -> list[int]:
    """Bit masks of fields; of two fingerprints within `radius` bits, those under one of the masks are equal.

    The masks are as wide as it takes for a group to hold no more than a tile, if the bits were random.
    """
    for equal in range(1, MOST_EQUAL + 1):
        edges = [BITS * k // (radius + equal) for k in range(radius + equal + 1)]
        if fingerprints <= TILE << (BITS * equal // (radius + equal)):
            break
    fields = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(fields, equal)]


def dealt_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """`fingerprint` once for each pair of tiles, `i` and `j`, that it is compared in, by group (`field` and `value`)."""
    signed = lambda mask: F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    fields = [
        F.struct(F.lit(k).alias("field"), F.col("fingerprint").bitwiseAND(signed(mask)).alias("value"))
        for k, mask in enumerate(field_masks(fingerprints.count(), radius))
    ]
    rows = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(F.array(*fields)))
    group = ["field", "value"]
    # Groups of more than a tile, by population count: which tiles it fills, and which come near enough.
    counts = rows.groupBy(*group, "ones").agg(F.count(F.lit(1)).alias("n"))
    by_ones = Window.partitionBy(*group).orderBy("ones")
    before = F.sum("n").over(by_ones) - F.col("n")
    large = F.sum("n").over(Window.partitionBy(*group)) > TILE
    counts = counts.select("*", large.alias("large"), F.floor(before / TILE).alias("first"), F.floor((before + F.col("n") - 1) / TILE).alias("last"))
    near = by_ones.rangeBetween(-radius, radius)
    counts = counts.select("*", F.min("first").over(near).alias("from"), F.max("last").over(near).alias("to")).where("large").drop("n", "large")
    own = F.coalesce(F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("last") - F.col("first") + 1), F.lit(0))
    others = F.sequence(F.coalesce("from", F.lit(0)), F.coalesce("to", F.lit(0)))
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return rows.join(counts, [*group, "ones"], "left").select("fingerprint", *group, F.inline(pairs))


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (`a`, `b`) that connect all fingerprints within `radius` bits of each other.

    `fingerprints` has distinct, non-NULL values in its column `fingerprint`.
    """
    group = ["field", "value", "i", "j"]
    dealt = dealt_tiles(fingerprints, radius).repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def links():
            found = spanning_links(np.concatenate(held), radius) if sum(map(len, held)) > 1 else []
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in group], axis=1)
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            starts = [0, *(1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if (key := tuple(keys[start])) != current:
                    if held:
                        yield links()
                    held, current = [], key
                held.append(values[start:end])
        if held:
            yield links()

    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The connected sets of a graph: `node` and `root`, the smallest node of its set.

    Every round links each node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until all nodes of a set hang on its smallest.
    Rounds grow with the logarithm of the longest path.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stage(large)
        least = stage(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        after = stage(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def near_duplicate_groups(
    documents: DataFrame, key: str, text: Column, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """`key`, `fingerprint` (bigint) and `component_id` of every document.

    Two documents are linked when their fingerprints differ in at most
    `radius` bits; a component is all that links reach, named by its smallest
    key.  NULL and blank texts have fingerprint 0 and are linked like others.
    Repeated rows stay; NULL keys never name a component unless it has no other.
    """
    marked = stage(documents.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")))
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("key").alias("least")))
    sets = connected(near_links(distinct.select("fingerprint"), radius))
    roots = stage(
        distinct.join(sets, F.col("node") == F.col("fingerprint"), "left").select(
            "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    names = stage(roots.groupBy("root").agg(F.min("least").alias("component_id")))
    components = stage(roots.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
