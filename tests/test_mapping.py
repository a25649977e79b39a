"""Mapping maintenance against a sequential replay of the change feed."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import mapping
from tests.conftest import sorted_rows

LOC_SCHEMA = "geographical_location_oid bigint, geographical_location string, seq bigint"
CHANGE_SCHEMA = "change_lsn bigint, op string, geographical_location_oid bigint, geographical_location string, changed_at timestamp"


def _feed(seed=3):
    rnd = random.Random(seed)
    snapshot = [(k, f"name{k}-{s}", s) for s, k in enumerate([1, 2, 2, 3, 4, 4, 4])]
    changes = []
    t0 = datetime.datetime(2026, 9, 1)
    for lsn in range(1, 40):
        op = rnd.choice(["insert", "update", "delete"])
        changes.append((lsn, op, rnd.randint(1, 7), None if rnd.random() < 0.1 else f"n{lsn}", t0 + datetime.timedelta(minutes=lsn)))
    rnd.shuffle(changes)
    return snapshot, changes + changes[:5]  # replays


def _replay(snapshot, changes):
    state = {}
    for k, name, _ in sorted(snapshot, key=lambda r: r[2]):
        state[k] = name
    for lsn, op, k, name, _ in sorted(set(changes)):
        if op == "delete":
            state.pop(k, None)
        else:
            state[k] = name
    return state


def test_upsert_equals_sequential_replay(spark):
    snapshot, changes = _feed()
    locs = spark.createDataFrame(snapshot, LOC_SCHEMA)
    ch = spark.createDataFrame(changes, CHANGE_SCHEMA).repartition(4)
    got = sorted_rows(mapping.location_mapping_upsert(locs, ch).collect())
    assert got == sorted_rows(_replay(snapshot, changes).items())


def test_diff_and_history_are_consistent(spark):
    snapshot, changes = _feed(5)
    locs = spark.createDataFrame(snapshot, LOC_SCHEMA)
    ch = spark.createDataFrame(changes, CHANGE_SCHEMA)
    before = _replay(snapshot, [])
    after = _replay(snapshot, changes)
    diff = {r[0]: r[1] for r in mapping.mapping_diff(locs, ch).collect()}
    for k in set(before) | set(after):
        if k not in before:
            assert diff[k] == "added"
        elif k not in after:
            assert diff[k] == "removed"
        elif before[k] != after[k]:
            assert diff[k] == "renamed"
        else:
            assert k not in diff
    history = mapping.location_mapping_history(locs, ch).collect()
    # The open-ended versions are exactly the final mapping.
    open_versions = {r[0]: r[2] for r in history if r["valid_to"] is None}
    assert open_versions == after


def test_enrich_as_of_picks_version_valid_at_detection_time(spark):
    locs = spark.createDataFrame([(1, "A", 1)], LOC_SCHEMA)
    t = datetime.datetime(2026, 9, 1)
    ch = spark.createDataFrame(
        [(1, "update", 1, "B", t), (2, "delete", 1, None, t + datetime.timedelta(hours=1))], CHANGE_SCHEMA
    )
    epoch = int(t.replace(tzinfo=datetime.timezone.utc).timestamp())
    dets = spark.createDataFrame(
        [(1, 1, 1, "x", epoch - 1), (1, 1, 2, "x", epoch), (1, 1, 3, "x", epoch + 3600), (2, 1, 4, "x", epoch)],
        "geographical_location_oid bigint, video_camera_oid int, detection_oid int, item_name string, timestamp_detected int",
    )
    history = mapping.location_mapping_history(locs, ch)
    got = {r["detection_oid"]: r["geographical_location"] for r in mapping.enrich_as_of(dets, history).collect()}
    assert got == {1: "A", 2: "B", 3: None, 4: None}
    assert mapping.enrich_as_of(dets, history, broadcast_bytes=None).count() == 4


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, None])
def test_detections_of_an_often_renamed_location_meet_few_of_its_versions(spark, monkeypatch, broadcast_bytes):
    start, rnd = 1_788_220_800, random.Random(4)
    at = lambda second: datetime.datetime.fromtimestamp(second, datetime.timezone.utc)
    # Location 1 changes once a minute, location 2 once, location 3 never.
    changes = [(n, "delete" if n % 50 == 0 else "update", 1, f"n{n}", at(start + 60 * n)) for n in range(1, 1001)]
    changes.append((5000, "update", 2, "late", at(start + 9)))
    locs = spark.createDataFrame([(k, f"first{k}", k) for k in (1, 2, 3)], LOC_SCHEMA)
    history = mapping.location_mapping_history(locs, spark.createDataFrame(changes, CHANGE_SCHEMA))
    times = [-(2**31), -1, start, start + 59, start + 60, start + 60_000, 2**31 - 1, *(start + rnd.randrange(-500, 61_000) for _ in range(900))]
    rows = [(k, 1, n, "cup", t) for n, t in enumerate(times) for k in (1, 2, 3, 4)]
    met = []
    join = type(locs).join

    def observed(self, other, on=None, how=None):
        if "__slice" in self.columns and "__part" in other.columns:
            met.append(other.groupBy("__k", "__part").agg(F.count_distinct("__n", "__f").alias("n")).agg(F.max("n")).first()[0])
        return join(self, other, on, how)

    monkeypatch.setattr(type(locs), "join", observed)
    got = mapping.enrich_as_of(spark.createDataFrame(rows, schemas.DETECTIONS), history, broadcast_bytes).collect()

    def expected(key, t):
        last = max((c for c in changes if c[2] == key and c[4].timestamp() <= t), default=None)
        return (None if last[1] == "delete" else last[3]) if last else f"first{key}" if key < 4 else None

    assert sorted_rows(got) == sorted_rows((*r, expected(r[0], r[4])) for r in rows)
    assert met and max(met) <= 4
