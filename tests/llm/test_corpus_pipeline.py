"""Stages of the corpus pipeline on small tables, and the whole of it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string"
# All texts and credentials here are made up for the test.
KEY = "token = 'q7Zr2LmX9vTb4KpW1sYd8NcJ5hGf'"


def _text(rng, n=60):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [_text(rng) for _ in range(8)]
    texts += [texts[0], "12 34 ...", None, "", "too short", f"{_text(rng)} {KEY}", "same words again and again " * 30]
    return spark.createDataFrame([(i, t, "en", "s", 1, f"own {i}") for i, t in enumerate(texts)], COLUMNS)


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rng = random.Random(1)
    a, b, c, d, e = (_text(rng) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e), (8, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


@pytest.mark.parametrize(("stage", "dropped"), [
    (corpus_pipeline.identify_language, {9, 10, 11}),
    (corpus_pipeline.apply_quality_rules, {9, 10, 11, 12, 14}),
    (corpus_pipeline.drop_near_duplicates, {8, 11}),
    (corpus_pipeline.remove_secrets, set()),
])
def test_stages_drop_what_they_say_and_keep_all_columns(spark, docs, stage, dropped):
    kept = stage(spark, docs, "")
    assert kept.schema.names == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == set(range(15)) - dropped
    assert all(r["quality"] == f"own {i}" for i, r in rows.items())
    if stage is corpus_pipeline.remove_secrets:
        assert "q7Zr2" not in rows[13]["text"] and rows[0]["text"] == docs.first()["text"]
        assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.values())


def test_the_whole_pipeline_packs_what_all_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == {0, 1, 2, 3, 4, 5, 6, 7, 13}
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert whole.where("n <> all").count() == 0
