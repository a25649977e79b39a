"""Documents with odd rows, and the tokenizer folder."""

from __future__ import annotations

import os
import random

import pytest

#: Columns that clash with names used inside the operators.
CLASHING = "key int, word string, n int, doc string, quality string, fingerprint string, vector string, found string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up ids and texts: NULL, empty, blank, repeated, very long and with special strings."""
    rng = random.Random(5)
    common = "the quick brown fox it's 2024 naïve café Straße can't STOP e-mail a_b x=1; наш 東京 𝒳 🙂".split()
    texts = [" ".join(rng.choices(common, k=k)) for k in (1, 3, 8, 20, 300)]
    texts += ["", " \n\t ", "a", "ab" * 3000, "<|endoftext|> x <|startoftext|>y", "é x y\x0bz", "\x00\x01", "\r\n\r\nend"]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, (90, None), (None, "no id here"), (91, " ".join(rng.choices(common, k=40_000))), rows[3], rows[3], (92, texts[3])]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, 1, "w", 2, "d", "q", "f", "v", "x") for i, t in odd_texts()]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {CLASHING}")
