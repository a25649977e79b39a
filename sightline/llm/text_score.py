"""Log-probabilities of documents under prediction by partial matching (PPM).

A text is its lower-cased words with a space after each and a NUL at the end.  Each
byte is predicted from the up to five bytes before it, across words.  Where the
longest known context has not seen the byte, the model escapes to the next shorter
one and leaves out the bytes that the longer one would have predicted.

Every byte run of the training texts counts, however rare.  Texts are handled in large
blocks, and only a block's distinct runs travel: they are counted over all blocks and
scored once, in groups by their three nearest context bytes, since all longer contexts
that a prediction can escape to have these in common.  The scores then return to the
blocks that asked, where every text adds up those of its bytes.  Runs of up to three
bytes, of which there are at most 2^24, are known to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sightline.sources.parquet import stage

#: Bytes of the longest context, and of the longest that every task knows.
LONGEST, SHORT = 5, 2
#: Text bytes of a block, at most, and those that are looked at together.
BLOCK, PIECE = 1 << 26, 1 << 20
#: Text bytes for each share of the runs.  Distinct runs grow ever slower than the texts, so there are at most so many shares.
SHARE, MOST_SHARES = 1 << 24, 1 << 14
#: Blocks whose counts are added up in one task.
TOGETHER = 64
#: Words at least as frequent as once in so many are looked up in a broadcast table of at most so many rows.
FREQUENT_SHARE = 1 << 19
START, END = b"\x01", b"\x00"
#: Bytes with A-Z as a-z.
LOWER = bytes(range(256)).lower()
#: Part of every byte's count in a context that goes to the escape.
DISCOUNT = 0.5
#: Pseudo-count of the word model that PPM is compared with.
PSEUDO = 0.1


def _numbers(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the pieces but the first LONGEST, with its context as one number, and how many each piece has.

    The highest byte is the one just before, the lowest the predicted one.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    numbers = data[LONGEST:].astype(np.uint64)
    for back in range(1, LONGEST + 1):
        numbers |= data[LONGEST - back : len(data) - back].astype(np.uint64) << np.uint64(8 * (LONGEST + 1 - back))
    sizes = np.array([len(p) - LONGEST for p in pieces])
    return numbers[np.arange(sizes.sum()) + np.repeat(LONGEST * np.arange(len(pieces)), sizes)], sizes


def predictions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with its context, as a number, and the index of its text.

    Start marks fill up the contexts at a text's start.
    """
    numbers, sizes = _numbers([START * LONGEST + t + END for t in texts])
    return numbers, np.repeat(np.arange(len(texts)), sizes)


def _pieces(texts: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Texts, each the last item of a tuple, cut where they are long and put together in lists of about PIECE bytes."""
    held, size = [], 0
    for *row, text in texts:
        coded = START * LONGEST + text + END
        for start in range(0, len(coded) - LONGEST, PIECE):
            part = coded[start : start + PIECE + LONGEST]
            held.append((*row, part))
            size += len(part)
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys stand in an ordered table, and whether they do."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _shorter(runs: np.ndarray) -> np.ndarray:
    """The runs without the farthest byte of their context."""
    return runs >> np.uint64(16) << np.uint64(8) | runs & np.uint64(255)


class Contexts:
    """All contexts of one length with the bytes seen after them."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, shorter: Contexts | None):
        self.runs, self.counts = runs, counts
        of = runs >> np.uint64(8)
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
        add = lambda x: np.add.reduceat(x, first) if len(first) else x[:0]
        self.contexts, self.occurs = of[first], add(counts)
        seen = np.diff(np.r_[first, len(of)])
        self.escape = DISCOUNT * seen
        #: Weight of the next shorter context without the bytes seen in this one.
        if shorter is None:
            self.below = 256.0 - seen
        else:
            again = shorter.counts[_places(shorter.runs, _shorter(runs))[0]] if len(runs) else counts
            self.below = shorter.occurs[_places(shorter.contexts, self.contexts >> np.uint64(8))[0]] - add(again - DISCOUNT) if len(runs) else counts


def short_contexts(runs: np.ndarray, counts: np.ndarray) -> list[Contexts]:
    """Contexts of 0 to SHORT bytes, from the runs of SHORT + 1 bytes."""
    tables = [_added(runs, counts)]
    for _ in range(SHORT):
        tables.append(_added(_shorter(tables[-1][0]), tables[-1][1]))
    levels: list[Contexts] = []
    for table in reversed(tables):
        levels.append(Contexts(*table, levels[-1] if levels else None))
    return levels


def byte_scores(asked: np.ndarray, numbers: np.ndarray, counts: np.ndarray, short: list[Contexts]) -> np.ndarray:
    """log10 probability of each asked prediction, from those counted in training with the same nearest bytes."""
    tables = [(numbers, counts)]
    for _ in range(LONGEST - SHORT - 1):
        tables.append(_added(_shorter(tables[-1][0]), tables[-1][1]))
    levels = list(short)
    for table in reversed(tables):
        levels.append(Contexts(*table, levels[-1]))

    scores = np.zeros(len(asked))
    weight = np.full(len(asked), np.nan)  # of the context that an escape led to
    left, runs = np.arange(len(asked)), asked
    for level in reversed(levels):
        context, known = _places(level.contexts, runs >> np.uint64(8))
        run, seen = _places(level.runs, runs)
        k = left[known]
        weight[k] = np.where(np.isnan(weight[k]), level.occurs[context[known]], weight[k])
        scores[left[seen]] += np.log10((level.counts[run[seen]] - DISCOUNT) / weight[left[seen]])
        escaped = known & ~seen
        e = left[escaped]
        scores[e] += np.log10(level.escape[context[escaped]] / weight[e])
        weight[e] = level.below[context[escaped]]
        left, runs = left[~seen], _shorter(runs[~seen])
    # No context has seen these bytes; they are equally likely.
    scores[left] -= np.log10(np.where(np.isnan(weight[left]), 256, weight[left]))
    return scores


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each block in turn: (row, trained, text)."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("block", "row", "trained", "text"))))
    for block, of_block in groupby(rows, itemgetter(0)):
        yield block, (r[1:] for r in of_block)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their texts in lower case, a space after each word, and the number of their block, which ends after BLOCK bytes."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        texts = pa.array([b" ".join([*t.translate(LOWER).split(), b""]) for t in batch.column("text").to_pylist()], pa.binary())
        before = size + np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy()])
        columns = [batch.column(c) for c in ("row", "key", "trained")] + [texts, pa.array(block + before[:-1] // BLOCK)]
        yield pa.record_batch(columns, ["row", "key", "trained", "text", "block"])
        block, size = block + int(before[-1] // BLOCK), int(before[-1] % BLOCK)


def _distinct_runs(shares: int):
    """Distinct runs of each block with their counts in training texts, dealt to shares by the three nearest bytes."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _block_texts(batches):
            tables: list[tuple[np.ndarray, np.ndarray]] = []
            for held in _pieces(texts):
                numbers, sizes = _numbers([part for *_, part in held])
                learned = np.repeat([trained for _, trained, _ in held], sizes)
                tables.append(_added(numbers, learned.astype(np.int64)))
                # Tables are added up like the digits of a binary counter, so each run is sorted few times.
                while len(tables) > 1 and len(tables[-2][0]) < 2 * len(tables[-1][0]):
                    tables.append(_added(*map(np.concatenate, zip(tables.pop(), tables.pop()))))
            runs, counts = _added(*map(np.concatenate, zip(*tables)))
            nearest = runs >> np.uint64(8 * (LONGEST - SHORT))
            share = ((nearest * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            runs, counts, share = runs[order], counts[order], share[order]
            first = np.flatnonzero(np.r_[True, share[1:] != share[:-1]])
            ends = np.r_[first[1:], len(share)]
            columns = {
                "share": pa.array(share[first], pa.int32()),
                "block": pa.array(np.full(len(first), block)),
                "runs": pa.array([_packed_runs(runs[i:j]) for i, j in zip(first, ends)], pa.binary()),
                "counts": pa.array([_packed(counts[i:j]) for i, j in zip(first, ends)], pa.binary()),
            }
            yield pa.record_batch(columns)

    return deal


def _packed_runs(runs: np.ndarray) -> bytes:
    return _packed(np.diff(runs, prepend=np.uint64(0)))


def _unpacked_runs(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _added_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The runs of some packed tables, with the sums of their counts; holds one table and the sum at a time."""
    runs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting, size = [], 0
    for packed, n in zip(table["runs"], table["counts"]):
        waiting.append((_unpacked_runs(packed.as_py()), _unpacked(n.as_py(), np.int64)))
        size += len(waiting[-1][0])
        if size > len(runs):
            runs, counts = _added(*map(np.concatenate, zip((runs, counts), *waiting)))
            waiting, size = [], 0
    return _added(*map(np.concatenate, zip((runs, counts), *waiting)))


class Scores:
    """Scores by run, found through a table of slots and, where two runs share one, by search."""

    def __init__(self, runs: np.ndarray, scores: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.scores = runs[order], scores[order]
        self.shift = np.uint64(64 - max(1, int(4 * len(runs)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.slots[self._slot(self.runs)] = np.arange(len(runs))

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return runs * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __getitem__(self, runs: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(runs)]
        missed = np.flatnonzero(self.runs[at] != runs)
        at[missed] = np.searchsorted(self.runs, runs[missed])
        return self.scores[at]


def _ppm(texts: DataFrame, total: int) -> DataFrame:
    """`row` and parts of its `ppm`, which add up to the log10 probability of its text."""
    shares = min(MOST_SHARES, max(1, ceil(total / SHARE)))
    packed = "runs binary, counts binary"
    asked = stage(texts.mapInArrow(_distinct_runs(shares), f"share int, block bigint, {packed}"))

    def add_up(table: pa.Table) -> pa.Table:
        runs, counts = _added_up(table)
        share = table["share"][:1].combine_chunks()
        return pa.table({"share": share, "runs": pa.array([_packed_runs(runs)], pa.binary()), "counts": pa.array([_packed(counts)], pa.binary())})

    # Blocks are added up some at a time, so that no task reads all of them, and then the sums.
    parts = max(1, ceil(total / BLOCK / TOGETHER))
    part = F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part")
    sums = asked.select("share", part, "runs", "counts").groupBy("share", "part").applyInArrow(add_up, f"share int, {packed}")
    counted = stage(sums.groupBy("share").applyInArrow(add_up, f"share int, {packed}"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs, counts in zip(batch.column("runs"), batch.column("counts")):
                runs, counts = _unpacked_runs(runs.as_py()), _unpacked(counts.as_py(), np.int64)
                known = counts > 0
                short, n = _added(runs[known] >> np.uint64(8 * (LONGEST - SHORT + 1)) << np.uint64(8) | runs[known] & np.uint64(255), counts[known])
                yield pa.record_batch({"run": pa.array(short.astype(np.int64)), "n": pa.array(n)})

    runs = counted.mapInArrow(shorten, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    short = texts.sparkSession.sparkContext.broadcast(
        short_contexts(*_added(runs["run"].to_numpy(dtype=np.uint64), runs["n"].to_numpy(dtype=np.float64)))
    )

    def answer(asking: pa.Table, known: pa.Table) -> pa.Table:
        runs, counts = _added_up(known)
        seen = counts > 0
        scores = Scores(runs, byte_scores(runs, runs[seen], counts[seen].astype(np.float64), short.value))
        found = [_packed(scores[_unpacked_runs(x.as_py())]) for x in asking["runs"]]
        return pa.table({"block": asking["block"], "runs": asking["runs"], "scores": pa.array(found, pa.binary())})

    copies = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    answers = (
        asked.select("share", part, "block", "runs")
        .groupBy("share", "part")
        .cogroup(copies.groupBy("share", "part"))
        .applyInArrow(answer, "block bigint, runs binary, scores binary")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, of_block in _block_texts(batches):
            for held in _pieces(of_block):
                rows, _, parts = zip(*held)
                sizes = np.array([len(p) for p in parts])
                data = zstandard.ZstdCompressor(level=3).compress(b"".join(parts))
                columns = [_packed(np.array(rows, dtype=np.int64)), _packed(sizes), data]
                yield pa.record_batch([pa.array([block]), *(pa.array([c], pa.binary()) for c in columns)], ["block", "rows", "sizes", "data"])

    def add_scores(pieces: pa.Table, answered: pa.Table) -> pa.Table:
        column = lambda name, unpack: np.concatenate([unpack(x.as_py()) for x in answered[name]])
        scores = Scores(column("runs", _unpacked_runs), column("scores", lambda x: _unpacked(x, np.float64)))
        rows, sums = [], []
        for ids, sizes, data in zip(pieces["rows"], pieces["sizes"], pieces["data"]):
            data, ends = zstandard.ZstdDecompressor().decompress(data.as_py()), np.cumsum(_unpacked(sizes.as_py(), np.int64))
            numbers, n = _numbers([data[i:j] for i, j in zip(np.r_[0, ends[:-1]], ends)])
            rows.append(_unpacked(ids.as_py(), np.int64))
            sums.append(np.add.reduceat(scores[numbers], np.cumsum(n) - n))
        return pa.table({"row": np.concatenate(rows), "ppm": np.concatenate(sums)})

    pieces = texts.mapInArrow(compress, "block bigint, rows binary, sizes binary, data binary")
    return pieces.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_scores, "row bigint, ppm double")


def score(documents: DataFrame, key: str, text: Column, trained: Column) -> DataFrame:
    """log10 probabilities of every whole text, learned from those where `trained` is true.

    Returns `key`, `trained`, `n_tokens` (words and one end), `n_known` (those
    seen in training), `train_tokens`, `base_score` (smoothed word frequencies)
    and `score` (PPM).  A-Z are lower-cased; NULL and empty texts are their end
    alone.  Repeated rows are scored each, NULL keys are kept, other columns
    dropped.
    """
    # Rows are numbered, so that repeated ones stay apart.  Each word has a space after it.
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.coalesce(trained, F.lit(False)).alias("trained"),
        F.coalesce(text, F.lit("")).cast("binary").alias("text"),
    )
    texts = stage(texts.mapInArrow(_numbered, StructType([*texts.schema.fields, StructField("block", LongType())])))
    rows = texts.select("row", "trained", F.explode(F.split(F.col("text").cast("string"), " ")).alias("word"))
    counted = stage(rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if("trained").alias("c")))
    all_tokens, total, distinct = counted.agg(F.sum("n"), F.sum("c"), F.count_if(F.col("c") > 0)).first()
    total = total or 0
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0

    base = F.log10((F.col("c") + PSEUDO) / F.lit(total + PSEUDO * (distinct + 1)))
    scored = counted.select("word", "n", (F.col("c") > 0).cast("long").alias("known"), base.alias("base"))
    frequent = F.col("n") >= (all_tokens or 0) / FREQUENT_SHARE
    table = F.broadcast(scored.where(frequent).drop("n"))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base")]
    rows = rows.drop("trained")
    common = rows.join(table, "word").groupBy("row").agg(*sums)
    rare = rows.join(table, "word", "left_anti").join(scored.where(~frequent).drop("n"), "word").groupBy("row").agg(*sums)
    parts = common.unionByName(rare).unionByName(_ppm(texts, size), allowMissingColumns=True)
    added = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "ppm")))
    return texts.drop("text", "block").join(added, "row").select(
        F.col("key").alias(key),
        "trained",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        F.col("ppm").alias("score"),
    )
