"""Ranked search of all documents for each of a set of short texts.

Each document is reduced once to the terms that any item asks for.  Blocks of these
rows are then searched for every item: the presence bits of the item's terms make one
mask for each document, documents with equal masks form a group, and no document of a
group can score higher than its terms at their highest counts in its shortest
document.  Groups are scored from the highest such bound down, until the next bound
lies below the scores that are already certain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.parquet import stage

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Text bytes that are split into terms at once.
PART = 1 << 22
#: Text of the items that are searched in one pass over the documents; more items take more passes.
ITEM_BYTES = 1 << 20
#: Documents scored at once, at least.
SCORED = 256
#: Parts of an item's results that are ranked apart first.
PARTS = 64


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time."""
    spaced = text.translate(TERM_BYTES)
    start = 0
    while start < len(spaced):
        end = spaced.find(b" ", start + PART)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def asked_terms(documents: DataFrame, asked: dict[bytes, int]) -> DataFrame:
    """`key`, `length` (all terms) and the numbers (`terms`) and `counts` of the asked ones, for documents with any term."""
    shared = documents.sparkSession.sparkContext.broadcast(asked)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column("text"):
                length, held = 0, Counter()
                for part in terms(text.as_py()):
                    length += len(part)
                    held.update(map(number, part))
                held.pop(None, None)
                lengths.append(length)
                found += held.keys()
                counts += held.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(lengths, pa.int64()), *lists], ["key", "length", "terms", "counts"]
            )

    key_type = documents.schema["key"].dataType.simpleString()
    rows = documents.mapInArrow(reduce_texts, f"key {key_type}, length bigint, terms array<int>, counts array<int>")
    return rows.where("length > 0")


def saturated(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document add to the score, for a weight of 1."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * damping)


class Block:
    """The asked terms of some documents, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, documents: int, length: int):
        self.keys = batch.column("key")
        self.terms = batch.column("terms").flatten().to_numpy()
        self.sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.damping = 50 + 50 * batch.column("length").to_numpy() * documents // length
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.values = saturated(counts, self.damping[owner])
        self.holders = owner[np.argsort(self.terms, kind="stable")]
        self.ends = np.r_[0, np.cumsum(np.bincount(self.terms, minlength=n_terms))]
        self.most = np.zeros(n_terms, dtype=np.int64)
        np.maximum.at(self.most, self.terms, counts)

    def groups(self, item: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document's group, those that hold the same terms of the item being one, and the groups' score bounds."""
        group = np.zeros(len(self.sizes), dtype=np.int64)
        masks = []
        for start in range(0, len(item), 64):
            mask = np.zeros(len(group), dtype=np.uint64)
            for bit, term in enumerate(item[start : start + 64].tolist()):
                mask[self.holders[self.ends[term] : self.ends[term + 1]]] |= np.uint64(1 << bit)
            masks.append(mask)
            values, of_mask = np.unique(mask, return_inverse=True)
            group = np.unique(group * len(values) + of_mask, return_inverse=True)[1]
        first = np.unique(group, return_index=True)[1]
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, group, self.damping)
        bounds = np.zeros(len(first), dtype=np.int64)
        for k, term in enumerate(item.tolist()):
            holding = np.flatnonzero(masks[k // 64][first] & np.uint64(1 << k % 64))
            bounds[holding] += weights[term] * saturated(self.most[term], least[holding])
        return group, bounds

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some documents, each with a term at least; terms of other items weigh 0."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.values[at], ends - sizes)

    def search(self, item: np.ndarray, weights: np.ndarray, certain: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the `k` best and their scores, `certain` being the best scores known before."""
        group, bounds = self.groups(item, weights)
        rows = np.argsort(-bounds[group], kind="stable")
        highest = bounds[group][rows]
        found, scores, start = [rows[:0]], [bounds[:0]], 0
        least = certain[0] if len(certain) == k else 1
        while start < len(rows) and highest[start] >= least:
            # Whole groups, and none whose bound lies below the least score needed.
            end = np.searchsorted(-highest, -highest[min(start + SCORED, len(rows)) - 1], side="right")
            end = min(end, np.searchsorted(-highest, -least, side="right"))
            found.append(rows[start:end])
            scores.append(self.scores(rows[start:end], weights))
            certain = np.sort(np.r_[certain, scores[-1]])[-k:]
            least = max(1, certain[0]) if len(certain) == k else 1
            start = end
        rows, scores = np.concatenate(found), np.concatenate(scores)
        return rows[scores >= least], scores[scores >= least]


def _search_items(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of each task for some items: the item's `number`, `key` and `score`."""
    asked: dict[bytes, int] = {}
    item_terms = []
    for row in items:
        own = {asked.setdefault(t, len(asked)) for part in terms(bytes(row["text"] or b"")) for t in part}
        item_terms.append(np.array(sorted(own), dtype=np.int64))

    index = stage(asked_terms(documents, asked))
    n, length = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(asked), dtype=np.int64)
    for term, count in holders:
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * count + 1)))
    shared = documents.sparkSession.sparkContext.broadcast((item_terms, [row["number"] for row in items], weights))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_items, numbers, all_weights = shared.value
        certain = [np.zeros(0, dtype=np.int64)] * len(of_items)
        own = np.zeros_like(all_weights)
        for batch in batches:
            block = Block(batch, len(all_weights), n, length)
            for i, item in enumerate(of_items):
                own[item] = all_weights[item]
                rows, scores = block.search(item, own, certain[i], k)
                own[item] = 0
                if not len(rows):
                    continue
                certain[i] = np.sort(np.r_[certain[i], scores])[-k:]
                best = pa.table({"key": block.keys.take(pa.array(rows)), "score": scores})
                best = best.sort_by([("score", "descending"), ("key", "ascending")])[:k]
                yield from best.append_column("number", pa.array([numbers[i]] * len(best))).to_batches()

    key_type = documents.schema["key"].dataType.simpleString()
    with_terms = index.where(F.size("terms") > 0)
    return with_terms.mapInArrow(search_blocks, f"key {key_type}, score bigint, number bigint")


def search(
    documents: DataFrame, key: str, text: Column, items: DataFrame, item_key: str, item_text: Column, k: int = 50
) -> DataFrame:
    """The `k` documents with the highest score for each item: `item_key`, `rank` from 1, `key`, `score`.

    A term weighs floor(1000 * ln((2N + 2) / (2 df + 1))), with N documents that
    have terms, df of them having this one.  Its occurrences c in a document of n
    terms add 10^9 c / (1000 c + 20 m) times the weight, where m is 50 for an
    empty document and 50 more for one of average length; divisions round down.
    Only scores above 0 count; equal ones are ordered by `key`, NULL last.

    NULL, empty and blank texts have no terms: such documents are never found and
    such items find nothing.  Every row of `items` is searched by itself, repeated
    ones too, and every row of `documents` is a document.  Other columns are
    dropped.  Items of more than ITEM_BYTES are searched in several passes.
    """
    asking = stage(
        items.select(
            F.monotonically_increasing_id().alias("number"), F.col(item_key).alias("item"), item_text.cast("binary").alias("text")
        )
    )
    texts = documents.select(F.col(key).alias("key"), text.cast("binary").alias("text")).where("text IS NOT NULL")
    passes = max(1, math.ceil((asking.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    found = None
    for turn in range(passes):
        some = asking.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == turn).select("number", "text").collect()
        of_some = _search_items(texts, some, k)
        found = of_some if found is None else found.union(of_some)

    order = [F.desc("score"), F.asc_nulls_last("key")]
    for group in (["number", F.pmod(F.xxhash64("key"), F.lit(PARTS))], ["number"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.join(asking.drop("text"), "number").select(
        F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"
    )
