"""Trie nodes against those counted from every conversation's prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sightline.llm import prefix_trie

SCHEMA = "id bigint, turn int, role string, text string, depth int, least string, n string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        words = lambda m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in members) for m in below),
            sum((len(members[m]) - 1) * words(m) for m in below),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=lambda r: (r[1], r[0]))


def _trie(spark, rows: list[tuple]) -> list[tuple]:
    conversations = spark.createDataFrame([(*r, 1, "x", "n") for r in rows], SCHEMA).repartition(3)
    turns = prefix_trie.numbered_turns(conversations, "id", F.col("turn"), F.col("role"), F.col("text"))
    return sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("segment", [1024, 1])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, segment):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "SHARE", 0.05)
    monkeypatch.setattr(prefix_trie, "JOINED", 7)
    rng = random.Random(8)
    # Made-up turns; few different ones, so that many conversations start alike.
    say = lambda: (rng.choice(["user", "bot"]), " ".join(rng.choices("ab", k=rng.randint(0, 2))))
    conversations = {c: [say() for _ in range(rng.choice([1, 2, 3, 6, 30]))] for c in range(60)}
    for c in range(60, 100):
        # Copies, and copies that stop early or go on.
        source = conversations[c % 7]
        conversations[c] = source[: rng.randint(1, len(source))] + [say() for _ in range(rng.choice([0, 0, 5]))]
    rows = [(c, d, *turn) for c, turns in conversations.items() for d, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert _trie(spark, rows) == _expected(conversations)


def test_missing_values_repeated_turns_and_empty_table(spark):
    # Made-up turns.
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", None), (None, 0, "user", "a")]
    rows += [(3, 2, "user", "a a"), (3, 2, "user", "a a"), (4, 0, "ab", "c"), (5, 0, "a", "bc"), (6, 0, None, None)]
    conversations = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "")], 3: [("user", "a a")] * 2}
    conversations |= {4: [("ab", "c")], 5: [("a", "bc")], 6: [("", "")]}
    assert _trie(spark, rows) == _expected(conversations)
    assert _trie(spark, []) == []


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(4, None), (2, None)], "conversation int, position bigint")
    turns = turns.withColumns({c: F.lit(None).cast("bigint") for c in ("a", "b", "words")})
    assert [tuple(r)[:-1] for r in prefix_trie.prefix_trie(turns).collect()] == [(2, 0, None, 2, 0, 1, 0)]
