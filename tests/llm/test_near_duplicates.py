"""Similarity hashes, their links and groups against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sightline.llm import near_duplicates
from tests.llm.conftest import odd_texts


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values: dict, radius: int) -> dict:
    """Smallest key reachable from each key, over all pairs."""
    keys = list(values)
    least = {k: k for k in keys}

    def top(k):
        while least[k] != k:
            k = least[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (values[a] ^ values[b]).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                least[y] = x
    return {k: top(k) for k in keys}


def test_fingerprints_of_odd_documents(odd_documents):
    got = near_duplicates.near_duplicate_groups(odd_documents, "doc_id", F.col("text")).collect()
    texts = odd_texts()
    prints = {t: _fingerprint(t) for _, t in texts}
    expected = _groups({i: prints[t] for i, t in texts if i is not None}, 4)
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64) for r in got if r["doc_id"] is not None) == sorted(
        (i, prints[t]) for i, t in texts if i is not None
    )
    assert len(got) == len(texts)
    assert all(r["component_id"] == expected[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert near_duplicates.near_duplicate_groups(odd_documents.limit(0), "doc_id", F.col("text")).count() == 0


@pytest.mark.parametrize("count", [200_000, 10**9, 50 * 10**9])
def test_near_fingerprints_are_equal_under_a_mask(count):
    rng = random.Random(1)
    masks = near_duplicates.field_masks(count, 4)
    assert count >> min(m.bit_count() for m in masks) <= near_duplicates.TILE
    for _ in range(2000):
        change = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not change & m for m in masks)


def test_distant_tiles_are_never_paired(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 20)
    monkeypatch.setattr(near_duplicates, "MOST_EQUAL", 1)
    # One group of equal low bits, with all population counts.
    rng = random.Random(2)
    values = {sum(1 << bit for bit in rng.sample(range(13, 63), rng.randint(0, 50))) for _ in range(600)}
    dealt = near_duplicates.dealt_tiles(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4)
    pairs = defaultdict(list)
    for r in dealt.where("field = 0").collect():
        pairs[r["i"], r["j"]].append(r["fingerprint"].bit_count())
    tiles = 1 + max(j for _, j in pairs)
    assert tiles == -(-len(values) // 20) and len(pairs) < tiles * (tiles + 1) / 4
    assert all(min(pairs[j, j]) - max(pairs[i, i]) <= 4 for i, j in pairs)


@pytest.mark.parametrize("tile", [8192, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    rng = random.Random(3)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        # Chains of small changes, so that distant members are linked only through others.
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    values = sorted(set(values))
    rng.shuffle(values)
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 4)
    roots = {r["node"]: r["root"] for r in near_duplicates.connected(links).collect()}
    found, expected = defaultdict(set), defaultdict(set)
    for k, v in enumerate(signed):
        found[roots.get(v, v)].add(k)
    for k, least in _groups(dict(enumerate(values)), 4).items():
        expected[least].add(k)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
