"""Packing tokenized documents into training windows of a fixed length.

Documents longer than a window are first cut into full windows.  What is left of
each document is packed whole, longest first, into the open window with the
least room that still holds it (best-fit decreasing).  Each task packs the
documents it reads, in blocks of bounded size, so nothing is shuffled and no
task gathers more than one block; a block leaves one partly filled window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Splitting rule of byte-level BPE tokenizer files.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ids that a task holds before it packs them.
BLOCK_TOKENS = 8_000_000


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE JSON file, as a faster encoder with the same ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level files write printable bytes as themselves, the others as letters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in label): i for label, i in spec["model"]["vocab"].items() if label not in special
    }
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The token ids of a whole text; special strings in it give their own id.

    The faster encoder gives up on white space of a million characters or so,
    which the tokenizers library encodes.
    """
    try:
        return byte_bpe(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_library(path).encode(text, add_special_tokens=False).ids)


class OpenWindows:
    """Windows with room left, in a segment tree over the room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least `length`, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            # Climb until a subtree with more room, to the right, has a window; then go down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Window number and offset of each piece; pieces are at most `size` long."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, n = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = windows.take_tightest(lengths[i])
        if found is None:
            found, n = (n, size), n + 1
        window, room = found
        placed[i] = window, size - room
        if room > lengths[i]:
            windows.add(window, room - lengths[i])
    return placed


def pack(
    documents: DataFrame, key: str, text: Column, tokenizer_path: str, size: int = 2048, end_token: int = 1
) -> DataFrame:
    """Tokenize every whole text, add `end_token` and pack all tokens into windows of `size`.

    Returns one row per piece: `key`, `start` (the document's tokens before it),
    `length`, `doc_tokens` (with the end token), `sequence_id`, `offset` (its
    place in the window, without gaps) and `tokens` (its ids, 32-bit
    little-endian).  Every token lies in exactly one piece.  NULL and empty
    texts are their end token alone.  Repeated rows are packed as separate
    documents, NULL keys are kept, and other columns are dropped.
    """
    source = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids of one task's windows lie together, far from those of other tasks.
        window_id = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        key_kind = None

        def full(key, ids, total, k):
            return key, k * size, size, total, ids[k * size : (k + 1) * size].tobytes()

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal window_id
            places = best_fit_decreasing([r[2] for r in rows], size)
            columns = list(zip(*rows))
            sequence = [window_id + w for w, _ in places]
            window_id += max(w for w, _ in places) + 1
            arrays = [
                pa.array(columns[0], key_kind),
                *(pa.array(c, pa.int64()) for c in (columns[1], columns[2], columns[3], sequence, [o for _, o in places])),
                pa.array(columns[4], pa.binary()),
            ]
            table = pa.table(arrays, names=["key", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            yield from table.to_batches(max_chunksize=5_000)
            rows.clear()

        held = 0
        for batch in batches:
            key_kind = batch.schema.field("key").type
            for k, t in zip(batch.column("key").to_pylist(), batch.column("text")):
                ids = token_ids(t.as_py().decode(errors="replace"), tokenizer_path)
                ids = np.append(ids, end_token).astype("<u4")
                total = len(ids)
                rows += [full(k, ids, total, w) for w in range(total // size)]
                if rest := total % size:
                    rows.append((k, total - rest, rest, total, ids[total - rest :].tobytes()))
                held += total
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    held = 0
        if rows:
            yield from packed()

    schema = (
        f"key {key_type}, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, tokens binary"
    )
    return source.mapInArrow(pack_task, schema).withColumnRenamed("key", key)
