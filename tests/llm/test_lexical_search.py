"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.llm import lexical_search
from tests.llm.conftest import CLASHING, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _expected(texts: list, items: list, k: int) -> list[tuple]:
    """(item, rank, key, score) by scoring every document."""
    counted = [(key, Counter(_terms(t))) for key, t in texts]
    counted = [(key, c) for key, c in counted if c]
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        rows = []
        for key, c in counted:
            m = 50 + 50 * sum(c.values()) * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(_terms(text))
                if t in c
            )
            if score > 0:
                rows.append((-score, key is None, key))
        out += [(item, rank, key, -s) for rank, (s, _, key) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0))[:k], 1)]
    return out


def _search(spark, texts: list, items: list, k: int) -> list[tuple]:
    documents = spark.createDataFrame([(*r, 1, "w", 2, "d", "q", "f", "v", "x") for r in texts], f"id bigint, text string, {CLASHING}")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item bigint, text string, score int")
    found = lexical_search.search(documents.repartition(3), "id", F.col("text"), asked, "item", F.col("text"), k)
    assert found.columns == ["item", "rank", "id", "score"]
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize(("k", "scored"), [(3, 2), (50, 256)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, k, scored):
    rng = random.Random(4)
    monkeypatch.setattr(lexical_search, "SCORED", scored)
    monkeypatch.setattr(lexical_search, "PART", 64)
    words = [f"w{i}" for i in range(150)]
    text = lambda n: " ".join(rng.choices(words, weights=range(1, 151), k=n))
    # Copies tie with each other; one item has more terms than a mask has bits.
    texts = [(i, text(rng.randint(1, 120))) for i in range(400)]
    texts += [(1000 + i, texts[7][1]) for i in range(60)] + odd_texts()
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, " ".join(words)), (21, texts[7][1]), (22, "naïve CAFÉ 東京, It's")]
    items += [(23, None), (24, ""), (25, "nowhere")]
    assert _search(spark, texts, items, k) == _expected(texts, items, k)


def test_items_in_several_passes_repeated_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 8)
    texts = [(1, "a b c"), (2, "a a d"), (3, None), (None, "b"), (4, "A, b!")]
    items = [(1, "a d"), (2, "b c"), (2, "b c"), (None, "d")]
    key = lambda r: (r[0] or 9, *r[1:3])
    assert sorted(_search(spark, texts, items[:2], 9), key=key) == _expected(texts, items[:2], 9)
    assert len(_search(spark, texts, items[1:3], 9)) == 2 * len(_expected(texts, items[1:2], 9))
    assert _search(spark, [], items[:1], 9) == [] == _search(spark, texts, [], 9)
    assert _search(spark, texts, [(None, "d")], 9)[0][2] == 2
