"""Language identification: sums over segmentations, odd texts and held-out accuracy."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import chain
from math import exp, isclose, prod

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from sightline.llm import language


def _segmentations(word: str, pieces: set[str]):
    """All ways to cut a word into pieces or single characters."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if end == 1 or word[:end] in pieces:
            yield from ([word[:end], *rest] for rest in _segmentations(word[end:], pieces))


def test_scores_sum_over_all_segmentations(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    known = language.vocabulary(path)
    hashes = {p: next(language.same_length([p]))[1][-1][0] for p in pieces}
    number = lambda p: int(np.searchsorted(known.hashes, hashes[p])) if p in pieces else known.uncovered
    weights = np.array([((k % 97 + 1) / 1e5, (k % 89 + 1) / 1e5) for k in range(known.uncovered)] + [(1e-7, 1e-7)])
    texts = ["the", "there", "thermal", "xq", "münchen", "the", "東x"]
    scores = language.LanguageModel(["one", "two"], weights, path).word_scores(texts)
    counts = defaultdict(float)
    for at, numbers, expected in language.expected_pieces(texts, known):
        for key in zip(at.tolist(), numbers.tolist(), expected.tolist()):
            counts[key[:2]] += key[2]
    for k, word in enumerate(texts):
        each = [list(map(number, s)) for s in _segmentations(language.WORD_START + word, pieces)]
        for of, score in enumerate(scores[k]):
            assert isclose(exp(score), sum(prod(weights[p][of] for p in s) for s in each), rel_tol=1e-9)
        total = sum(known.uncovered ** -len(s) for s in each)
        for piece in set(chain.from_iterable(each)):
            expected = sum(s.count(piece) * known.uncovered ** -len(s) for s in each) / total
            assert isclose(counts[k, piece], expected, rel_tol=1e-9)


def test_most_held_out_documents_get_their_language(spark, data_dir, tokenizer_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = language.learn(documents.where(~held_out), F.col("text"), F.col("lang"), path)
    predicted = documents.where(held_out).select("lang", language.predict(spark, F.col("text"), model).alias("of"))
    right, n = predicted.agg(F.count_if(F.col("lang") == F.col("of.language")), F.count(F.lit(1))).first()
    assert n > 100 and right / n > 0.9


def test_rare_languages_are_learned_in_full(spark, monkeypatch, tokenizer_dir):
    monkeypatch.setattr(language, "LEARNED_DOCUMENTS", 5)
    rows = [(f"the dog and cat number {i}", "en") for i in range(3000)] + [(f"der hund und {w}", "de") for w in ("katze", "maus", "vogel")]
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = language.learn(spark.createDataFrame(rows, "t string, l string"), F.col("t"), F.col("l"), path)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([("katze maus vogel",), ("the dog and cat",)], "t string")
    assert [r[0] for r in texts.select(language.predict(spark, F.col("t"), model)["language"]).collect()] == ["de", "en"]


def test_odd_texts_and_models_without_languages(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    labelled = [("der hund und die katze", "de"), ("the dog and the cat", "en"), (None, "en"), ("ohne", None), ("", "xx")]
    model = language.learn(spark.createDataFrame(labelled, "t string, l string"), F.col("t"), F.col("l"), path)
    got = odd_documents.select("text", language.predict(spark, F.col("text"), model).alias("of")).collect()
    for text, (found, score) in got:
        has_letter = any(map(str.isalpha, text or ""))
        assert (found in ("de", "en")) == has_letter and (found == "und") == (not has_letter) and 0 <= score <= 1
    none = language.learn(spark.createDataFrame([], "t string, l string"), F.col("t"), F.col("l"), path)
    assert odd_documents.where(language.predict(spark, F.col("text"), none)["language"] != "und").count() == 0
