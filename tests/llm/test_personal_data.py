"""Pattern matches against plain patterns, and message passing against all labellings.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightline.llm import personal_data
from sightline.llm.personal_data import Field, Words, added_spans, pattern_spans
from tests.llm.conftest import odd_texts

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _valid(kind: int, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    luhn = (sum(map(int, odd)) + sum(2 * int(d) - 9 * (int(d) > 4) for d in even)) % 10 == 0
    return (True, kind != 1 or all(int(p) <= 255 for p in match.split(".")), 16 <= len(digits) <= 19 and luhn, 8 <= len(digits) <= 15)[kind]


def test_pattern_matches_equal_those_of_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "x.y", "@", ".", "@b", ".com", "1", "22", "255", "256", "0007", " ", "-", "+", "(", ")", "_", "%", "é", "\n"]
    parts += ["4111 1111 1111 1111", "+49 30 12345"]
    texts = [t or "" for _, t in odd_texts()] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(20_000)]
    for text in texts:
        plain = [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if _valid(k, m[0])]
        assert pattern_spans(text) == plain, text


@pytest.mark.parametrize("text", ["7" * 500_000, "a" * 500_000 + "@b", "+" * 200_000, "1.2." * 100_000, "+1" + " " * 500_000, "1 " * 100_000])
def test_long_runs_take_no_more_than_seconds(text):
    words = Words()
    words.add(0, text, pattern_spans(text))


def _field(rng) -> Field:
    alike = rng.normal(size=(5, 5))
    return Field(rng.normal(size=(sum(Field.SIZES), 5)), rng.normal(size=(5, 5)), alike + alike.T)


def test_messages_give_exact_probabilities_without_loops():
    field = _field(np.random.default_rng(1))
    words = Words()
    text = "a1 b22 (333) and c1234567 then +1 c1234567"
    words.add(0, text, [(3, text.index("+1"), text.index("+1") + 2)])
    assert words.neighbours == [0, 1, 4] and words.likes == [(3, 5)]
    n = len(words.spans)
    own = Field.of_shapes(np.array(words.shapes)) @ field.shapes
    left, right = {k + 1: k for k in words.neighbours}, {k: k + 1 for k in words.neighbours}
    sums = np.zeros((n, 5))
    for labels in product(range(5), repeat=n):
        if labels[4] != 4:
            continue
        score = sum(own[k, x] for k, x in enumerate(labels))
        score += sum(field.beside[labels[k], labels[k + 1]] for k in words.neighbours) + field.alike[labels[3], labels[5]]
        score += sum(field.beside[0, x] * (k not in left) + field.beside[x, 0] * (k not in right) for k, x in enumerate(labels))
        for k, x in enumerate(labels):
            sums[k, x] += np.exp(score)
    assert np.allclose(field.probabilities(words), sums / sums.sum(axis=1, keepdims=True), atol=1e-3)


def test_personal_data_that_patterns_miss(spark):
    rng = random.Random(6)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    phone = lambda: f"+1 ({digits(3)}) 555-{digits(4)}"
    mail = lambda: f"{rng.choice(['kim', 'lee', 'sam'])}.{digits(2)}@mail.example.com"
    known = []
    for _ in range(300):
        p, m = phone(), mail()
        known.append(f"Version 2.0 of {digits(4)} is out, call {p} or write to {m} by {digits(2)}. Once more: {p}, {m}; item {digits(9)}.")
    texts = [
        "Call +1 (415) 555-0142 10.20.30.40 now",  # the pattern takes both for one number
        "Call +1 (415) 555-0142 or, at home, (415) 555-0142 today",
        "Version 2.0, item 123456789, in 2024",
        "",
        None,
    ]
    rows = [(t,) for t in known + texts]
    documents = spark.createDataFrame(rows, "text string")
    field = personal_data.learn(documents, F.col("text"))
    found = documents.select("text", personal_data.find_personal_data(spark, F.col("text"), field).alias("found")).collect()
    assert [len(r["found"]) for r in found[: len(known)]] == [4] * len(known)
    spans = [[(s["kind"], r["text"][s["start"] : s["end"]], s["matched"]) for s in r["found"]] for r in found[len(known) :]]
    assert spans == [
        [("ip", "10.20.30.40", True), ("phone", "+1 (415) 555-0142", False)],
        [("phone", "+1 (415) 555-0142", True), ("phone", "(415) 555-0142", False)],
        [],
        [],
        [],
    ]
    assert personal_data.learn(documents.limit(0), F.col("text")).shapes.shape == (sum(Field.SIZES), 5)


def test_without_known_personal_data_nothing_is_added():
    nothing = pd.DataFrame(columns=["digits", "layout", "card", "before", "after", "like", "label", "n"], dtype=np.int64)
    texts = ["12345 (030) 12345-67 a@b 1.2 ab12cd"]
    assert added_spans(texts, [pattern_spans(t) for t in texts], Field.fit(nothing)) == [[]]
