"""Token counts, encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm import bpe_automaton, packing, token_count
from tests.llm.conftest import odd_texts


@pytest.fixture(scope="module")
def word_bpe(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_counts_ids_and_decoded_text_are_the_librarys(odd_documents, word_bpe):
    library = Tokenizer.from_file(word_bpe)
    encoded = bpe_automaton.encode(odd_documents, "doc_id", F.col("text"), word_bpe)
    found = encoded.select("doc_id", "ids", bpe_automaton.decode(F.col("ids"), word_bpe)).collect()
    ids_of = [(i, library.encode(text or "", add_special_tokens=False).ids) for i, text in odd_texts()]
    assert Counter((i, tuple(ids), decoded) for i, ids, decoded in found) == Counter(
        (i, tuple(ids), library.decode(ids, skip_special_tokens=False)) for i, ids in ids_of
    )
    counted = odd_documents.select("doc_id", token_count.token_count(F.col("text"), word_bpe)).collect()
    assert Counter(map(tuple, counted)) == Counter((i, len(ids)) for i, ids in ids_of)


def test_dataset_texts_have_the_librarys_ids(spark, data_dir, word_bpe):
    library = Tokenizer.from_file(word_bpe)
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for text, ids in bpe_automaton.encode(documents, "text", F.col("text"), word_bpe).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids


def _merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Each merge in rank order, over the whole word from the left."""
    symbols = list(word)
    for u, v in merges:
        out = []
        for s in symbols:
            if out and (out[-1], s) == (u, v):
                out[-1] += s
            else:
                out.append(s)
        symbols = out
    return symbols


def test_merging_by_hand_gives_the_same_tokens():
    merges = [("a", "b"), ("a", "a"), ("ab", "ab"), ("b", "a"), ("aa", "ab"), ("aa", "aa"), ("b", "b")]
    vocabulary = {s: i for i, s in enumerate(["a", "b", *(u + v for u, v in merges)])}
    automaton = bpe_automaton.MergeAutomaton(vocabulary, merges)
    ranks = {pair: r for r, pair in enumerate(merges)}
    rng = random.Random(1)
    for _ in range(3000):
        word = "".join(rng.choices("ab", k=rng.randint(1, 14)))
        expected = _merged(word, merges)
        assert automaton.encode(word) == expected
        assert token_count.merged_length(list(word), ranks) == len(expected)


def test_packed_pieces_rebuild_every_document(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(odd_documents, "doc_id", F.col("text"), path, 64).collect()
    by_document = defaultdict(Counter)
    for p in pieces:
        ids = np.frombuffer(p["tokens"], dtype="<u4").tolist()
        assert len(ids) == p["length"] and p["start"] + p["length"] <= p["doc_tokens"]
        by_document[p["doc_id"]][p["start"], tuple(ids)] += 1
    expected = defaultdict(Counter)
    for doc_id, text in odd_texts():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected[doc_id].update((s, tuple(ids[s : s + 64])) for s in range(0, len(ids), 64))
    assert by_document == expected
    windows = defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for placed in windows.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t"])
def test_very_long_white_space_is_encoded_as_by_the_library(tokenizer_dir, blank):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    text = "one" + blank * (2_000_000 // len(blank)) + "a two"
    assert packing.token_ids(text, path).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_best_fit_decreasing_takes_the_tightest_window():
    rng = random.Random(2)
    for size in (1, 7, 64, 100):
        lengths = [rng.randint(1, size) for _ in range(300)]
        rooms, expected = [], []
        for length in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting, default=size)
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
            expected.append((length, size - room))
        placed = packing.best_fit_decreasing(lengths, size)
        assert sorted((n, offset) for n, (_, offset) in zip(lengths, placed)) == sorted(expected)
        assert len({w for w, _ in placed}) == len(rooms)


def test_empty_tables(odd_documents, tokenizer_dir, word_bpe):
    none = odd_documents.limit(0)
    assert bpe_automaton.encode(none, "doc_id", F.col("text"), word_bpe).count() == 0
    assert packing.pack(none, "doc_id", F.col("text"), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
