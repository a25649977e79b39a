"""Vector search against brute force."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import nearest


def _exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    scores = [(-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query]
    return [(-s, i) for s, i in sorted(scores)[:k]]


def test_recall_and_scores_on_the_dataset(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    vectors = {
        r["vec_id"]: v
        for r in table.select("vec_id", "embedding").collect()
        if r["embedding"] and None not in r["embedding"] and np.isfinite(v := np.array(r["embedding"], dtype=float)).all() and v.any()
    }
    got = nearest.nearest(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
        assert math.isclose(r["score"], float((vectors[r["query_id"]] * vectors[r["vec_id"]]).sum()), rel_tol=1e-12)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = sum(len({i for _, i in _exact(vectors, q, 20)} & set(ranked.values())) for q, ranked in found.items())
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("k", [3, 20])
def test_odd_vectors_and_ties(spark, k):
    rows = [(i, [1.0, float(i % 3)]) for i in range(12)]
    odd = [(50, None), (51, []), (52, [0.0, 0.0]), (53, [None, 1.0]), (54, [math.nan, 1.0]), (55, [math.inf, 1.0])]
    odd += [(None, [1.0, 1.0]), (56, [1.0]), (57, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "id bigint, v array<double>, vector string, rank int")
    vectors = {i: np.array(v) for i, v in rows}
    got = nearest.nearest(table, "id", "v", F.lit(True), k).collect()
    for query in vectors:
        ranked = [(r["score"], r["id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert ranked == _exact(vectors, query, k)
    assert {r["query_id"] for r in got} == set(vectors)
    assert nearest.nearest(table.limit(0), "id", "v", F.lit(True), k).count() == 0


def test_recall_on_random_directions_with_lists_and_queries_dealt_to_several_tasks(spark, monkeypatch):
    # Many short lists, so that a query reads only some of them.
    monkeypatch.setattr(nearest, "LIST_LENGTH", 16)
    monkeypatch.setattr(nearest, "BLOCK", 8)
    points = np.random.default_rng(5).normal(size=(6000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {i: p for i, p in enumerate(points)}
    table = spark.createDataFrame([(i, p.tolist()) for i, p in vectors.items()], "id int, v array<double>")
    found = nearest.nearest(table, "id", "v", F.col("id") % 50 == 0, 20).groupBy("query_id").agg(F.collect_set("id").alias("ids"))
    hits = [len({i for _, i in _exact(vectors, r["query_id"], 20)} & set(r["ids"])) for r in found.collect()]
    assert len(hits) == 120 and sum(hits) / (20 * 120) >= 0.9


def test_queries_in_small_lists_get_all_neighbours(spark):
    rng = np.random.default_rng(2)
    # Tight groups of three, far apart from a large one.
    points = [*rng.normal(size=(900, 4)), *(c + rng.normal(size=4) * 1e-3 for c in 1000 * np.eye(4) for _ in range(3))]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id int, v array<double>")
    got = nearest.nearest(table, "id", "v", F.col("id") >= 900, 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == {i: 20 for i in range(900, 912)}


def test_fitting_centroids_takes_memory_for_the_vectors_and_not_for_all_distances():
    points = np.random.default_rng(3).normal(size=(40_000, 8))
    tracemalloc.start()
    try:
        graph = nearest.CentroidGraph(nearest.balanced_centroids(points, 2000, rounds=2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(graph.links) == 2000
    # All distances at once are 640 MB.
    assert peak < 200e6
