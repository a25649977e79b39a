"""Streaming jobs: restart from a checkpoint processes only new input, exactly once."""

from __future__ import annotations

import datetime
import json
import os
import time

from sightline import schemas
from sightline.operators import mapping
from sightline.streaming import jobs
from tests.conftest import sorted_rows

MSG_SCHEMA = schemas.MESSAGES


def _msg(offset, det, item="cup", t=1_700_000_000, arrival=None):
    """A made-up broker record carrying one valid detection payload."""
    payload = json.dumps(
        {"geographical_location_oid": 1, "video_camera_oid": 2, "detection_oid": det, "item_name": item, "timestamp_detected": t}
    )
    ts = arrival or datetime.datetime(2023, 11, 14, 22, 20)
    return ("cams", 0, offset, ts, 0, None, payload)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_sanitize_restart_adds_only_new_messages(spark, tmp_path):
    src = tmp_path / "messages"
    # A replayed message and a deliberately truncated payload, made up for the test.
    first = [_msg(0, 1), _msg(1, 2), _msg(1, 2), ("cams", 0, 2, datetime.datetime(2023, 11, 14), 0, None, "{bad")]
    spark.createDataFrame(first, MSG_SCHEMA).coalesce(1).write.parquet(str(src / "batch=0"))
    out, bad, ck = str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "ck")
    for q in jobs.sanitize_messages(spark, str(src / "batch=0"), out, bad, ck):
        _run(q)
    assert spark.read.parquet(out).count() == 2
    assert spark.read.parquet(bad).count() == 1
    # A new file holding a replay of message 0 and a producer retry of detection 2.
    spark.createDataFrame([_msg(0, 1), _msg(3, 2), _msg(4, 3)], MSG_SCHEMA).coalesce(1).write.mode("append").parquet(
        str(src / "batch=0")
    )
    for q in jobs.sanitize_messages(spark, str(src / "batch=0"), out, bad, ck):
        _run(q)
    got = sorted(r["detection_oid"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_top_items_stream_matches_batch_ranking(spark, tmp_path):
    src = str(tmp_path / "messages")
    rows = [_msg(i, i, item) for i, item in enumerate(["a", "b", "b", "c", "c", "c", "d"])]
    spark.createDataFrame(rows, MSG_SCHEMA).write.parquet(src)
    out = str(tmp_path / "top")
    _run(jobs.top_items_stream(spark, src, out, str(tmp_path / "ck"), 3, max_files_per_trigger=1))
    assert sorted_rows(spark.read.parquet(out).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_mapping_upsert_stream_survives_restart(spark, tmp_path):
    locs = str(tmp_path / "locations")
    spark.createDataFrame([(1, "A", 1), (2, "B", 2)], schemas.LOCATIONS_WITH_SEQ).write.parquet(locs)
    changes = tmp_path / "changes"
    t = datetime.datetime(2026, 9, 1)
    schema = schemas.LOCATION_CHANGES
    spark.createDataFrame([(1, "update", 1, "A2", t), (2, "insert", 3, "C", t)], schema).coalesce(1).write.parquet(str(changes))
    table, ck = str(tmp_path / "mapping"), str(tmp_path / "ck")
    _run(jobs.mapping_upsert_stream(spark, locs, str(changes), table, ck))
    spark.createDataFrame([(3, "delete", 2, None, t), (2, "insert", 3, "C", t)], schema).coalesce(1).write.mode("append").parquet(
        str(changes)
    )
    _run(jobs.mapping_upsert_stream(spark, locs, str(changes), table, ck))
    got = sorted_rows(jobs.read_mapping_table(spark, table).collect())
    batch = mapping.location_mapping_upsert(spark.read.parquet(locs), spark.read.parquet(str(changes)))
    assert got == sorted_rows(batch.collect()) == [(1, "A2"), (3, "C")]


def _write_in_order(spark, src, files):
    """One file for each list of records; the file source orders files by modification time."""
    now = time.time()
    for k, rows in enumerate(files):
        before = set(src.glob("*.parquet"))
        spark.createDataFrame(rows, MSG_SCHEMA).coalesce(1).write.mode("append").parquet(str(src))
        for f in set(src.glob("*.parquet")) - before:
            os.utime(f, (now - 100 + k, now - 100 + k))


def test_watermark_drops_late_rows(spark, tmp_path):
    base = 1_700_000_000 - 1_700_000_000 % 3600
    arrival = datetime.datetime.fromtimestamp(base + 5 * 3600, datetime.timezone.utc).replace(tzinfo=None)
    files = [
        [_msg(i, i, "a", base + 60 * i, arrival) for i in range(3)] + [_msg(10, 10, "a", base + 2 * 3600 + 1800, arrival)],
        [_msg(11, 11, "a", base + 4 * 3600, arrival)],
        # A camera clock ten hours ahead: kept aside, and closes no hour.
        [_msg(12, 12, "a", base + 15 * 3600, arrival)],
        # Far behind the watermark once the files before it are read: dropped.
        [_msg(20, 20, "a", base + 30, arrival)],
    ]
    src = tmp_path / "messages"
    _write_in_order(spark, src, files)
    out = str(tmp_path / "out")
    misdated = str(tmp_path / "misdated")
    for q in jobs.watermarked_hourly_counts(spark, str(src), out, misdated, str(tmp_path / "ck"), max_files_per_trigger=1):
        _run(q)
    got = {(r["hour"].replace(tzinfo=None), r["count"]) for r in spark.read.parquet(out).collect()}
    h0 = datetime.datetime.fromtimestamp(base, datetime.timezone.utc).replace(tzinfo=None)
    assert (h0, 3) in got
    assert (h0 + datetime.timedelta(hours=2), 1) in got
    assert [r["detection_oid"] for r in spark.read.parquet(misdated).collect()] == [12]


def test_dedupe_keeps_late_and_misdated_first_deliveries(spark, tmp_path):
    t = 1_700_000_000
    at = lambda seconds: datetime.datetime.fromtimestamp(t + seconds, datetime.timezone.utc)
    files = [
        [_msg(0, 1, t=t, arrival=at(5)), _msg(1, 2, t=t + 50 * 3600, arrival=at(6))],
        [_msg(2, 3, t=t + 7200, arrival=at(7205))],
        # First delivered three hours late, and a redelivery.
        [_msg(3, 4, t=t - 3600, arrival=at(7210)), _msg(4, 1, t=t, arrival=at(7211))],
    ]
    src, out = tmp_path / "messages", str(tmp_path / "out")
    _write_in_order(spark, src, files)
    _run(jobs.dedupe_within_watermark(spark, str(src), out, str(tmp_path / "ck"), max_files_per_trigger=1))
    assert sorted(r["detection_oid"] for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]


def test_other_jobs_resume_from_their_checkpoint(spark, tmp_path):
    src, locs = str(tmp_path / "messages"), str(tmp_path / "locations")
    spark.createDataFrame([(1, "Quay", 1)], schemas.LOCATIONS_WITH_SEQ).write.parquet(locs)
    path = lambda name: str(tmp_path / name)
    start = [
        lambda: jobs.archive_messages(spark, src, path("archive"), path("ck1")),
        lambda: jobs.enrich_message_stream(spark, src, locs, path("named"), path("ck2")),
        lambda: jobs.top_items_stream(spark, src, path("top"), path("ck3")),
        lambda: jobs.location_name_counts_stream(spark, src, locs, path("names"), path("ck4")),
    ]
    # The second run's file repeats a message of the first.
    for rows in ([_msg(0, 1), _msg(1, 2)], [_msg(1, 2), _msg(2, 3)]):
        spark.createDataFrame(rows, MSG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        for job in start:
            _run(job())
    assert spark.read.parquet(path("archive")).count() == 3
    named = spark.read.parquet(path("named")).select("detection_oid", "geographical_location")
    assert sorted_rows(named.collect()) == [(1, "Quay"), (2, "Quay"), (3, "Quay")]
    assert sorted_rows(spark.read.parquet(path("top")).collect()) == [("cup", 3)]
    assert sorted_rows(spark.read.parquet(path("names")).collect()) == [("Quay", 3)]


def test_detection_files_are_enriched_once(spark, tmp_path):
    src, locs, out, ck = (str(tmp_path / n) for n in ("detections", "locations", "out", "ck"))
    spark.createDataFrame([(1, "Quay", 1)], schemas.LOCATIONS_WITH_SEQ).write.parquet(locs)
    for det in (1, 2):
        spark.createDataFrame([(1, 1, det, "a", 1)], schemas.DETECTIONS).coalesce(1).write.mode("append").parquet(src)
        _run(jobs.enrich_detection_files(spark, src, locs, out, ck))
    assert sorted(r["detection_oid"] for r in spark.read.parquet(out).collect()) == [1, 2]


def test_mapping_upsert_stream_ignores_older_changes(spark, tmp_path):
    locs, changes, table, ck = (str(tmp_path / n) for n in ("locations", "changes", "mapping", "ck"))
    spark.createDataFrame([(1, "A", 1)], schemas.LOCATIONS_WITH_SEQ).write.parquet(locs)
    t = datetime.datetime(2026, 9, 1)
    for change in ((5, "update", 1, "new", t), (3, "update", 1, "old", t)):
        spark.createDataFrame([change], schemas.LOCATION_CHANGES).coalesce(1).write.mode("append").parquet(changes)
        _run(jobs.mapping_upsert_stream(spark, locs, changes, table, ck))
    assert sorted_rows(jobs.read_mapping_table(spark, table).collect()) == [(1, "new")]


def test_dedupe_keeps_detections_of_wrong_clocks_in_any_batch(spark, tmp_path):
    src = str(tmp_path / "messages")
    at = lambda hour: datetime.datetime(2026, 9, 1 + hour // 24, hour % 24, tzinfo=datetime.timezone.utc)
    for k in range(5):
        # Made-up messages a day apart: one in time, one by a clock that started anew, and the last one again.
        rows = [_msg(10 * k, k, t=int(at(20 * k).timestamp()), arrival=at(20 * k)), _msg(10 * k + 1, 100 + k, t=86400, arrival=at(20 * k))]
        spark.createDataFrame([*rows, (*rows[1][:2], 10 * k + 2, *rows[1][3:])], MSG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    out = str(tmp_path / "out")
    _run(jobs.dedupe_within_watermark(spark, src, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    found = sorted(r["detection_oid"] for r in spark.read.parquet(out).collect())
    assert found == [0, 1, 2, 3, 4, 100, 101, 102, 103, 104]
