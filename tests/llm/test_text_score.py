"""Prediction by partial matching: proper probabilities, exact base scores, better scores for likely text."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import text_score
from tests.llm.conftest import odd_texts

#: Bytes of the longest context.
LONGEST = text_score.LONGEST
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _coded(text: str | None) -> bytes:
    return b"\x01" * LONGEST + " ".join(_tokens(text)).encode() + b"\x00"


def _byte_score(runs: Counter, context: bytes, byte: int) -> float:
    """log10 probability of a byte, one escape after the other; `runs` counts all runs of up to LONGEST + 1 bytes."""
    score, left_out = 0.0, set()
    for start in range(len(context) + 1):
        shorter = context[start:]
        seen = {b: n for b in range(256) if (n := runs[shorter + bytes([b])])}
        if not seen:
            continue
        weight = sum(seen.values()) - sum(n - 0.5 for b, n in seen.items() if b in left_out)
        if byte in seen:
            return score + log10((seen[byte] - 0.5) / weight)
        score += log10(0.5 * len(seen) / weight)
        left_out = set(seen)
    return score - log10(256 - len(left_out))


def _runs(texts: list[str]) -> Counter:
    coded = [_coded(t) for t in texts]
    return Counter(c[start : end + 1] for c in coded for end in range(LONGEST, len(c)) for start in range(end - LONGEST, end + 1))


def test_every_byte_is_predicted_from_all_runs_before_it(spark, monkeypatch):
    monkeypatch.setattr(text_score, "BLOCK", 400)
    monkeypatch.setattr(text_score, "PIECE", 50)
    monkeypatch.setattr(text_score, "SHARE", 300)
    monkeypatch.setattr(text_score, "TOGETHER", 2)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("the then a é there once 東京 ab".split(), k=rng.randint(0, 12))) for _ in range(60)]
    texts += ["seen only once here", "unseen zebra, once ab"]
    runs = _runs([t for i, t in enumerate(texts) if i % 4])
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r["id"]: r["score"] for r in text_score.score(rows, "id", F.col("text"), F.col("id") % 4 != 0).collect()}
    for i, text in enumerate(texts):
        coded = _coded(text)
        expected = sum(_byte_score(runs, coded[k - LONGEST : k], coded[k]) for k in range(LONGEST, len(coded)))
        assert isclose(got[i], expected, rel_tol=1e-9), text


def test_word_order_and_rare_words_count(spark):
    prose = "she opened the old door and looked into the garden"
    shuffled = "garden the looked old into she and door the opened"
    texts = [prose] * 3 + ["a b"] * 200_000 + ["rare zyxwvut"] + [prose, shuffled, "zyxwvut", "zywxvut"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scored = text_score.score(rows, "id", F.col("text"), F.col("id") < len(texts) - 4)
    ordered, salad, known, unknown = (r["score"] for r in scored.where(~F.col("trained")).orderBy("id").collect())
    assert ordered > salad + 5
    assert known > unknown + 5


def test_bytes_after_a_context_have_probability_one_in_all():
    numbers, _ = text_score.predictions([b"the then there a ", b"the a ", b"a"])
    numbers, counts = np.unique(numbers, return_counts=True)
    short = text_score.short_contexts(numbers >> np.uint64(32) << np.uint64(8) | numbers & np.uint64(255), counts.astype(float))
    for context in (b"\x01" * 5, b"e the", b" then", b"zzzzz", b"zz th", b"zzzze"):
        nearest_first = int.from_bytes(context[::-1] + b"\x00", "big")
        asked = np.array([nearest_first + b for b in range(256)], dtype=np.uint64)
        assert isclose((10 ** text_score.byte_scores(asked, numbers, counts.astype(float), short)).sum(), 1, rel_tol=1e-9), context


def _tokens(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*WORD.findall(lower), ""]


def test_counts_and_base_scores(odd_documents):
    trained = F.col("doc_id") % 3 != 0
    got = text_score.score(odd_documents, "doc_id", F.col("text"), trained).collect()
    texts = odd_texts()
    learned = Counter(w for i, t in texts if i is not None and i % 3 for w in _tokens(t))
    total, distinct = sum(learned.values()), len(learned)

    def expected(i, t):
        words = _tokens(t)
        base = sum(log10((learned[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        return i, i is not None and i % 3 != 0, len(words), sum(learned[w] > 0 for w in words), total, round(base, 4)

    assert Counter((*r[:5], round(r["base_score"], 4)) for r in got) == Counter(expected(*row) for row in texts)
    assert all(r["score"] < 0 for r in got)
    assert text_score.score(odd_documents.limit(0), "doc_id", F.col("text"), trained).count() == 0


def test_likely_spellings_score_higher(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("text IS NOT NULL").select("doc_id", "text")
    reversed_too = documents.unionByName(documents.select((-1 - F.col("doc_id")).alias("doc_id"), F.reverse("text").alias("text")))
    known = (F.col("doc_id") >= 0) & (F.col("doc_id") % 10 != 0)
    scores = {r["doc_id"]: r["score"] for r in text_score.score(reversed_too, "doc_id", F.col("text"), known).collect()}
    held_out = [i for i in scores if i >= 0 and i % 10 == 0]
    assert held_out and all(scores[i] > scores[-1 - i] for i in held_out if scores[i] < -20)
