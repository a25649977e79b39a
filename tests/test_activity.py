"""Per-camera activity operators against brute-force Python over the same rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import activity, uploads
from tests.conftest import sorted_rows


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        cam = rnd.choice([1, 2, 3])
        # Bursts with gaps of varied length, negative times included.
        t = rnd.choice([-90000, 0, 5000, 40000, 100000]) + rnd.randint(0, 4000)
        rows.append((rnd.choice([5, 6]), cam, rnd.randint(0, 50), rnd.choice(["a", "b"]), t))
    rows += rows[:20]  # repeated uploads
    return rows


def _sessions(rows, gap):
    out = []
    for cam in sorted({r[1] for r in rows}):
        times = sorted(r[4] for r in rows if r[1] == cam)
        start, prev, n = times[0], times[0], 0
        for t in times:
            if t - prev > gap:
                out.append((cam, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((cam, start, prev, n))
    return out


def _gaps(rows, gap):
    out = []
    for cam in sorted({r[1] for r in rows}):
        times = sorted({r[4] for r in rows if r[1] == cam})
        out += [(cam, a, b, b - a) for a, b in zip(times, times[1:]) if b - a > gap]
    return out


def test_sessions_and_gaps_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, schemas.DETECTIONS).repartition(5)
    for gap in (1800, 3000, 21600):
        got = activity.camera_sessions(df, gap).selectExpr(
            "video_camera_oid", "unix_seconds(session_start)", "unix_seconds(session_end)", "detections"
        )
        assert sorted_rows(got.collect()) == sorted_rows(_sessions(rows, gap))
        gaps = activity.camera_silence_gaps(df, gap).selectExpr(
            "video_camera_oid", "unix_seconds(gap_start)", "unix_seconds(gap_end)", "gap_seconds"
        )
        assert sorted_rows(gaps.collect()) == sorted_rows(_gaps(rows, gap))


def test_cameras_multiple_locations_picks_main_id(spark):
    rows = [(5, 1, 0, "a", 0), (5, 1, 1, "a", 1), (6, 1, 2, "a", 2), (7, 2, 3, "a", 3), (8, 3, 4, "a", 4), (9, 3, 5, "a", 5)]
    got = sorted_rows(activity.cameras_multiple_locations(spark.createDataFrame(rows, schemas.DETECTIONS)).collect())
    assert got == sorted_rows([(1, 2, 5, 2 / 3), (3, 2, 8, 0.5)])


def test_duplicates_and_dedupe(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    assert activity.dedupe_detections(df).count() == len(set(rows))
    dups = {tuple(r[:5]): r["copies"] for r in activity.duplicate_detections(df).collect()}
    assert dups == {r: rows.count(r) for r in set(rows) if rows.count(r) > 1}


def test_approx_distinct_cameras_close_to_exact(spark):
    rows = [(1, c, c, "a", c) for c in range(3000)] + [(2, 1, 1, "a", 1)]
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    est = {r[0]: r[1] for r in activity.approx_distinct_cameras_per_location(df).collect()}
    exact = {r[0]: r[1] for r in activity.distinct_cameras_per_location(df).collect()}
    assert exact == {1: 3000, 2: 1}
    assert est[2] == 1 and abs(est[1] - 3000) / 3000 < 0.05


def _runs(rows):
    out = []
    for cam in sorted({r[1] for r in rows}):
        pts = sorted((r[4], r[0]) for r in rows if r[1] == cam)
        cur = None
        for t, k in pts:
            if cur and cur[1] == k:
                cur[3], cur[4] = t, cur[4] + 1
            else:
                if cur:
                    out.append(tuple(cur))
                cur = [cam, k, t, t, 1]
        out.append(tuple(cur))
    return out


def test_location_runs_cross_bucket_edges(spark):
    rnd = random.Random(11)
    rows = []
    for cam in (1, 2):
        t = -50
        for _ in range(300):
            t += rnd.choice([0, 1, 3, 9])  # same-second rows and gaps across bucket edges
            rows.append((rnd.choice([5, 5, 5, 6, 7]), cam, 0, "a", t))
    rows += rows[:30]  # repeated uploads
    df = spark.createDataFrame(rows, schemas.DETECTIONS).repartition(4)
    for width in (7, 50, 3600):
        got = activity.camera_location_runs(df, width).selectExpr(
            "video_camera_oid", "geographical_location_oid", "unix_seconds(run_start)", "unix_seconds(run_end)", "rows"
        )
        assert sorted_rows(got.collect()) == sorted_rows(_runs(rows))


def test_sessions_are_cut_without_grouping_them_again(spark):
    rnd = random.Random(6)
    rows = [(1, c, n, "cup", t) for c in (1, 2) for n, t in enumerate([0, 1800, 3601, 2**31 - 1, -1, *(rnd.randrange(10**6) for _ in range(700))])]
    sessions = activity.camera_sessions(spark.createDataFrame(rows, schemas.DETECTIONS))
    expected = []
    for camera in (1, 2):
        last = None
        for t in sorted(r[4] for r in rows if r[1] == camera):
            if last is None or t - last > 1800:
                expected.append([camera, t, t, 0])
            expected[-1][2:] = t, expected[-1][3] + 1
            last = t
    got = sessions.select("video_camera_oid", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "detections")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected))
    # Above the windows, which run over sorted rows, nothing holds sessions in memory.
    assert "Aggregate" not in sessions._jdf.queryExecution().executedPlan().toString().split("Window")[0]


def _late(rows):
    """Late uploads and largest lateness per camera, uploads without a number coming first."""
    found, newest = {}, {}
    for seq, _, camera, _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        if camera is None or t is None or not 0 <= t < 10_000:
            continue
        late = newest.get(camera, t) - t
        if late > 0 and seq is not None:
            count, most = found.get(camera, (0, 0))
            found[camera] = count + 1, max(most, late)
        newest[camera] = max(newest.get(camera, t), t)
    return sorted((camera, *v) for camera, v in found.items())


@pytest.mark.parametrize("step", [1, 10**12])
def test_late_uploads_of_busy_and_quiet_cameras(spark, step):
    rnd = random.Random(7)
    # Made-up uploads: camera 1 is busy, numbers have a gap, some rows lack a value, and some come twice.
    rows = [
        (k * step + (10**15 if k > 900 else 0), None, rnd.choice([1, 1, 1, 2, 3, 4]), "cup", k + rnd.choice([0, 0, -5, -200, 20_000]))
        for k in range(1000)
    ]
    rows += rows[::50] + [(None, None, 1, "cup", 40), (None, None, 1, "cup", 30), (None, None, 2, "cup", 60)]
    rows += [(5, None, None, "cup", 9), (6, None, None, "cup", 1), (7, None, 3, "cup", None)]
    rnd.shuffle(rows)
    log = spark.createDataFrame(rows, "upload_seq bigint, uploaded_at timestamp, video_camera_oid int, item_name string, timestamp_detected int")
    for block in (1 << 20, 300, 7):
        assert sorted(map(tuple, uploads.late_uploads_per_camera(log, 0, 10_000, block).collect())) == _late(rows)
    assert uploads.late_uploads_per_camera(log.limit(0), 0, 10_000).collect() == []


def _shuffled_rows(plan):
    """Rows that the exchanges of a finished plan have written."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_rows(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_shuffled_rows(children.apply(k)) for k in range(children.size()))


def test_uploads_of_quiet_cameras_are_shuffled_once(spark):
    # Made-up uploads whose numbers lie far apart, as those of a database log do.
    log = spark.range(0, 10_000, 1, 2).selectExpr(
        "id * 1000000000 AS upload_seq", "CAST(id % 10 AS int) AS video_camera_oid", "CAST(id AS int) AS timestamp_detected"
    )
    late = uploads.late_uploads_per_camera(log, 0, 10_000)
    assert late.collect() == []
    assert _shuffled_rows(late._jdf.queryExecution().executedPlan()) < 10_100
