"""Tables kept current by streams: any split into runs, and restarts at any point, give one result."""

from __future__ import annotations

import datetime
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sightline import schemas
from sightline.operators.enrich import refresh_names
from sightline.sources.dated import DatedTable
from sightline.streaming import tables
from tests.conftest import sorted_rows

UTC = datetime.timezone.utc


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write(spark, rows, schema, folder, files):
    """`rows` as so many files, in the order given."""
    for k in range(files):
        spark.createDataFrame(rows[k::files], schema).coalesce(1).write.mode("append").parquet(folder)


def _uploads(rng, n):
    """Made-up uploads of two days in a row, some detected on the day before or by a wrong clock."""
    start = datetime.datetime(2026, 9, 3, 20, tzinfo=UTC)
    for seq in range(n):
        at = start + datetime.timedelta(minutes=seq)
        back = rng.choice([0, 0, 600, 90_000])
        yield seq, at, rng.randint(1, 4), rng.choice("abc"), rng.choice([int(at.timestamp()) - back] * 9 + [0])


def _expected_counts(rows):
    out = defaultdict(lambda: [0, 0, datetime.date.min])
    for _, at, _, item, t in rows:
        day = datetime.datetime.fromtimestamp(t, UTC).date()
        count = out[day, item]
        count[0] += 1
        count[1] += at.date() > day
        count[2] = max(count[2], at.date())
    return sorted_rows((*key, *value) for key, value in out.items())


def _message(offset, ts, **fields):
    payload = json.dumps(fields) if fields else "{"
    return "cam-health", offset % 2, offset, ts, 1, None, payload


def test_camera_health_in_any_order(spark, tmp_path):
    # Made-up heartbeats and detections; replays, a payload that is both, and one that is neither.
    at = lambda m: datetime.datetime(2026, 9, 1, 0, m, tzinfo=UTC)
    detection = {"geographical_location_oid": 1, "detection_oid": 3, "item_name": "cup", "timestamp_detected": 5}
    messages = [
        _message(0, at(1), type="heartbeat", video_camera_oid=7, fw="1.0"),
        _message(1, at(9), type="heartbeat", video_camera_oid=7, fw="1.1"),
        _message(2, at(9), type="heartbeat", video_camera_oid=7, fw="0.9"),
        _message(3, at(5), video_camera_oid=7, **detection),
        _message(4, at(6), type="heartbeat", video_camera_oid=8, fw=2, **detection),
        _message(5, at(7), type="heartbeat", video_camera_oid="8"),
        _message(6, at(8)),
    ]
    # Of the two at minute 9 the one in partition 1 is later.  Times are seconds, whatever the machine's time zone.
    second = lambda m: int(at(m).timestamp())
    expected = [(7, 3, second(9), "1.1", 1, second(5)), (8, 1, second(6), None, 1, second(6))]
    for seed in range(2):
        rows = messages + messages[:5]
        random.Random(seed).shuffle(rows)
        source, table = str(tmp_path / f"log{seed}"), str(tmp_path / f"table{seed}")
        for part in (rows[:6], rows[6:]):
            _write(spark, part, schemas.MESSAGES, source, 2)
            _run(tables.refresh_camera_health(spark, source, table, f"{table}-ck", max_files_per_trigger=1))
        last_beat, last_detection = F.unix_seconds("beat.msg_ts"), F.unix_seconds("last_detection")
        health = tables.camera_health(table).read(spark)
        health = health.select("video_camera_oid", "heartbeats", last_beat, "beat.firmware", "detections", last_detection)
        assert sorted_rows(health.collect()) == expected


def test_weekly_cameras_from_daily_sketches_alone(spark, tmp_path, data_dir):
    source, table = str(tmp_path / "detections"), str(tmp_path / "table")
    stored = spark.read.parquet(f"{data_dir}/sf0.001/detections.parquet")
    # Made-up extra rows: one busy location with more cameras than a sketch counts exactly.
    busy = spark.range(60_000).selectExpr(
        "5L AS geographical_location_oid", "CAST(id % 20000 AS int) AS video_camera_oid", "0 AS detection_oid",
        "'cup' AS item_name", "CAST(1788220800 + 86400 * (id % 3) AS int) AS timestamp_detected",
    )
    rows = stored.unionByName(busy)
    rows.repartition(3).write.parquet(source)
    _run(tables.refresh_daily_cameras(spark, source, table, f"{table}-ck", max_files_per_trigger=1))
    found = {(r[0], r[1]): r[2] for r in tables.active_cameras(spark, table).collect()}
    exact = defaultdict(set)
    for key, camera, t in rows.select("geographical_location_oid", "video_camera_oid", "timestamp_detected").distinct().collect():
        for k in range(7):
            exact[key, datetime.date(1970, 1, 1) + datetime.timedelta(days=t // 86400 + k)].add(camera)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= (1 if len(v) <= 10 else 0.1 * len(v)) for k, v in exact.items())


def test_only_dates_with_renamed_rows_are_written_again(spark, tmp_path):
    schema = StructType([*schemas.ENRICHED.fields, StructField("detection_date", DateType())])
    store = DatedTable(str(tmp_path / "store"), schema)
    days = [datetime.date(2026, 9, d) for d in (1, 2, 3)]
    rows = [(key, 1, n, "cup", 5, name, day) for n, (key, name, day) in enumerate([
        (1, "Old", days[0]), (1, "Old", days[0]), (2, "Same", days[0]), (2, "Same", days[1]), (3, None, days[1]), (4, "Gone", days[2]),
    ])]
    store.replace(spark.createDataFrame(rows, schema))
    files = lambda day: set(store.read(spark, [day]).inputFiles())
    before = [files(day) for day in days]
    latest = spark.createDataFrame([(1, "New"), (2, "Same"), (3, None), (9, "Other")], "geographical_location_oid bigint, geographical_location string")
    # A refresh that was cut off, made up for the test: its files are there, but not its end mark.
    spark.createDataFrame(rows[:1], schema).write.partitionBy("detection_date").parquet(f"{store.path}/version=1")
    os.remove(f"{store.path}/version=1/_SUCCESS")
    assert sorted_rows(store.read(spark).collect()) == sorted_rows(rows)

    assert sorted_rows(refresh_names(spark, store, latest).collect()) == [(days[0], 3, 2, 1), (days[2], 1, 1, 1)]
    names = {1: "New", 2: "Same", 3: None, 4: None}
    assert sorted_rows(store.read(spark).collect()) == sorted_rows((*r[:5], names[r[0]], r[6]) for r in rows)
    assert files(days[1]) == before[1] and not files(days[0]) & before[0]
    assert refresh_names(spark, store, latest).collect() == []


def _payload(**changes):
    """A made-up detection payload."""
    fields = {"geographical_location_oid": 1, "video_camera_oid": 2, "detection_oid": 3, "item_name": "cup", "timestamp_detected": 5}
    return json.dumps(fields | changes)


def test_missing_uploads_over_several_runs(spark, tmp_path):
    at = lambda hour: datetime.datetime(2026, 9, 1 + hour // 24, hour % 24, tzinfo=UTC)
    # Made-up uploads a day before, exactly a day after, and too late.
    uploads = [(k, at(hour), 2, "cup", t) for k, (hour, t) in enumerate([(0, 1), (48, 2), (49, 3), (72, 4)])]
    messages = [("cams", 0, t, at(24), 1, None, _payload(timestamp_detected=t)) for t in range(1, 6)]
    paths = [str(tmp_path / x) for x in ("messages", "uploads", "delivered", "times")]
    for part in range(2):
        _write(spark, messages[part::2] + messages[:1], schemas.MESSAGES, paths[0], 2)
        _write(spark, uploads[1 - part :: 2], schemas.UPLOADS, paths[1], 1)
        for query in tables.match_uploads(spark, *paths, str(tmp_path / "ck"), max_files_per_trigger=1):
            _run(query)
    assert sorted(r["msg_offset"] for r in tables.missing_uploads(spark, *paths[2:]).collect()) == [3, 4, 5]


@pytest.mark.parametrize("runs", [1, 2])
def test_missing_uploads_merge_only_messages_of_several_batches(spark, tmp_path, runs):
    at = datetime.datetime(2026, 9, 1, tzinfo=UTC)
    # Made-up uploads that every run repeats, some without an item or a time; the first two messages are replayed too.
    uploads = [(k, at, 2, item, t) for k, (item, t) in enumerate([("cup", 1), ("cup", 1), (None, 2), ("cup", None)])]
    uploads_schema = "upload_seq bigint, uploaded_at timestamp, video_camera_oid int, item_name string, timestamp_detected int"
    messages = [("cams", None if t == 3 else 0, t, at, 1, None, _payload(timestamp_detected=t)) for t in (1, 2, 3, 1, 2)]
    messages_schema = StructType([StructField(f.name, f.dataType) for f in schemas.MESSAGES.fields])
    paths = [str(tmp_path / x) for x in ("messages", "uploads", "delivered", "times")]
    for _ in range(runs):
        _write(spark, messages, messages_schema, paths[0], 1)
        _write(spark, uploads, uploads_schema, paths[1], 1)
        for query in tables.match_uploads(spark, *paths, str(tmp_path / "ck")):
            _run(query)
    missing = tables.missing_uploads(spark, *paths[2:])
    assert sorted_rows(missing.select("msg_partition", "msg_offset").collect()) == [(0, 2), (None, 3)]
    assert missing._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == runs - 1


def test_refreshed_dates_are_written_without_gathering_them_again(spark, tmp_path, monkeypatch):
    schema = StructType([*schemas.ENRICHED.fields, StructField("detection_date", DateType())])
    store = DatedTable(str(tmp_path / "store"), schema)
    rows = [(n % 3, 1, n, "cup", 5, "Old", datetime.date(2026, 9, 1 + n % 2)) for n in range(60)]
    store.replace(spark.createDataFrame(rows, schema))
    latest = spark.createDataFrame([(0, "New"), (1, "Old"), (2, "Old")], "geographical_location_oid bigint, geographical_location string")
    gathered = []
    monkeypatch.setattr(type(latest), "hint", lambda self, name, *columns: gathered.append(name) or self)
    assert refresh_names(spark, store, latest).count() == 2
    assert gathered == []
    assert sorted_rows(store.read(spark).collect()) == sorted_rows((*r[:5], "Old" if r[0] else "New", r[6]) for r in rows)
