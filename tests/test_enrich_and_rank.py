"""Lookup enrichment and ranking on small tables built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import enrich, ranking
from tests.conftest import sorted_rows

DETS = [
    (1, 10, 100, "apple", 1000),
    (1, 10, 101, "apple", 1001),
    (1, 11, 102, "pear", 1002),
    (2, 12, 103, "apple", 1003),
    (3, 13, 104, "fig", 1004),  # id unknown to the lookup
    (1, 10, 100, "apple", 1000),  # repeated upload copy
    (2, 12, 105, "Apple", 1005),  # differs from "apple" only in case
]
LOCS = [
    (1, "Old Street", 1),
    (1, "New Street", 5),
    (1, "Old Street", 1),  # copy of the seq-1 row
    (2, "Harbour", 2),
    (4, "Unused", 3),
]


@pytest.fixture()
def facts(spark):
    return spark.createDataFrame(DETS, schemas.DETECTIONS)


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(LOCS, schemas.LOCATIONS_WITH_SEQ)


def _names(df):
    return sorted_rows(df.select("detection_oid", "geographical_location").collect())


def test_last_value_per_key_takes_largest_seq(lookup):
    got = sorted_rows(enrich.last_value_per_key(lookup).collect())
    assert got == [(1, "New Street"), (2, "Harbour"), (4, "Unused")]


def test_lookup_join_keeps_every_row_once(facts, lookup):
    out = enrich.enrich(facts, lookup)
    assert out.columns == schemas.DETECTION_COLUMNS + ["geographical_location"]
    assert out.count() == len(DETS)
    names = dict((d, n) for d, n in _names(out))
    assert names[100] == "New Street" and names[103] == "Harbour" and names[104] is None


def test_broadcast_and_shuffle_joins_agree(facts, lookup):
    latest = enrich.last_value_per_key(lookup)
    small = enrich.lookup_join(facts, latest)
    shuffled = enrich.lookup_join(facts, latest, broadcast_bytes=None)
    tiny_bound = enrich.lookup_join(facts, latest, broadcast_bytes=1)
    assert sorted_rows(small.collect()) == sorted_rows(shuffled.collect()) == sorted_rows(tiny_bound.collect())


@pytest.mark.parametrize("times", [1, 10])
def test_frequent_keys_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch, times):
    monkeypatch.setattr(enrich, "KEY_ROWS", 100)
    # Location 10 has a third of all rows, as many have none.
    rows = spark.range(900 * times).selectExpr("CASE id % 3 WHEN 0 THEN 10 WHEN 1 THEN id END AS k", "id AS n")
    lookup = spark.range(20).selectExpr("id AS lk", "CAST(id AS string) AS name")
    tasks = []
    join = type(rows).join

    def observed(self, other, on=None, how=None):
        if "__salt" in self.columns:
            tasks.append(self.groupBy("k", "__salt").count().agg(F.max("count")).first()[0])
        return join(self, other, on, how)

    monkeypatch.setattr(type(rows), "join", observed)
    joined = enrich.salted_join(rows, lookup, F.col("k") == F.col("lk"), "k", "lk")
    assert max(tasks) < 150
    assert joined.count() == 900 * times
    assert joined.where("name = '10'").count() == 300 * times + 1  # and the row numbered 10
    assert enrich.frequent_keys(rows, "k").count() == 2


def test_broadcast_only_below_measured_bound(facts, lookup):
    latest = enrich.last_value_per_key(lookup)
    planned = enrich.lookup_join(facts, latest)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in planned
    assert enrich.lookup_size_bytes(latest) > 0


def test_lookup_column_equals_lookup_join(facts, lookup):
    latest = enrich.last_value_per_key(lookup)
    a = enrich.lookup_join(facts, latest)
    b = enrich.lookup_column(facts, latest)
    assert sorted_rows(a.collect()) == sorted_rows(b.collect())


def test_hot_key_is_spread_over_tasks(spark, lookup, monkeypatch):
    monkeypatch.setattr(enrich, "KEY_ROWS", 100)
    rows = [(1, i % 7, i, "apple", i) for i in range(2000)] + [(2, 1, 1, "pear", 1)]
    facts = spark.createDataFrame(rows, schemas.DETECTIONS).repartition(4)
    latest = enrich.last_value_per_key(lookup)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        split = enrich.lookup_join(facts, latest, broadcast_bytes=0)
        tasks = split.where("geographical_location_oid = 1").groupBy(F.spark_partition_id()).count().collect()
        joined = sorted_rows(split.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 1200
    assert joined == sorted_rows(enrich.lookup_join(facts, latest).collect())


def test_null_fact_key_never_matches(spark, lookup):
    facts = spark.createDataFrame(
        [(None, 1, 1, "x", 1)],
        "geographical_location_oid bigint, video_camera_oid int, detection_oid int, item_name string, timestamp_detected int",
    )
    null_key = spark.createDataFrame(
        [(None, "nowhere", 9)], "geographical_location_oid bigint, geographical_location string, seq bigint"
    )
    latest = enrich.last_value_per_key(lookup.unionByName(null_key))
    assert enrich.lookup_join(facts, latest).first()["geographical_location"] is None
    assert enrich.lookup_column(facts, latest).first()["geographical_location"] is None


def test_rebalance_places_rows_by_time(facts):
    out = enrich.rebalance(facts, 4).withColumn("p", F.spark_partition_id())
    rows = out.collect()
    assert len(rows) == len(DETS)
    assert all(r["p"] == r["timestamp_detected"] % 4 for r in rows)
    with pytest.raises(ValueError):
        enrich.rebalance(facts, 0)


def test_top_items_breaks_ties_by_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("d",)], "item_name string")
    got = [tuple(r) for r in ranking.top_items(df, 3).collect()]
    assert got == [("c", 2), ("a", 1), ("b", 1)]
    assert ranking.top_items(df, 0).count() == 0
    with pytest.raises(ValueError):
        ranking.top_items(df, -1)
    with pytest.raises(ValueError):
        ranking.top_items(df, True)


def test_top_with_ties_keeps_every_tied_label(spark):
    rows = [("a",)] * 3 + [("b",)] * 3 + [("c",)] * 2 + [("d",)] + [("e",)]
    counts = ranking.count_by_key(spark.createDataFrame(rows, "item_name string"))
    got = sorted_rows(ranking.top_with_ties(counts, 3).collect())
    assert got == [("a", 3, 1), ("b", 3, 1), ("c", 2, 2), ("d", 1, 3), ("e", 1, 3)]


def test_with_position_numbers_across_partitions(spark):
    # Many partitions, so the per-partition offsets are exercised.
    counts = spark.range(0, 500, 1, 7).select(
        F.col("id").alias("key"), (F.col("id") % 37).alias("count")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    got = ranking.with_position(counts, "count", "key").collect()
    spark.conf.unset("spark.sql.exchange.reuse")
    expected = sorted(((r[0], r[1]) for r in counts.collect()), key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(500))
    assert [(r["key"], r["count"]) for r in by_pos] == expected


def test_filter_by_position_and_top_per_group(spark):
    counts = spark.createDataFrame(
        [("x", "a", 5), ("x", "b", 5), ("x", "c", 1), ("y", "a", 2), ("y", None, 9)],
        "g string, item_name string, count bigint",
    )
    cut = sorted_rows(ranking.filter_by_position(counts.drop("g"), 2).collect())
    assert cut == [("a", 5, 1), (None, 9, 0)]
    per = sorted_rows(ranking.top_per_group(counts, "g", 1).collect())
    assert per == [("x", "a", 5, 1), ("y", None, 9, 1)]


def test_rebalance_deals_out_similar_rows_side_by_side(spark):
    rows = spark.range(400).selectExpr("id AS t", "CAST(id * 7 % 5 AS string) AS item").coalesce(1)
    parts = enrich.rebalance(rows, 4, "t", ("item",)).rdd.glom().collect()
    assert [{r["t"] % 4 for r in part} for part in parts] == [{0}, {1}, {2}, {3}]
    assert all([r["item"] for r in part] == sorted(r["item"] for r in part) for part in parts)
