"""Dataset queries with no single exact answer, checked by their laws against DuckDB."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import pytest

from sightline.plans import activity, enrichment, messages, streams
from tests.conftest import duckdb_rows

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(params=DATASETS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} dataset")
    return path


def _fold(label):
    # Written independently of the library: NFKC, collapse Unicode white space, lower-case.
    text = unicodedata.normalize("NFKC", label)
    text = re.sub("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", " ", text)
    return text.strip(" ").lower()


def test_normalized_item_counts(spark, folder):
    exact = duckdb_rows(folder, "SELECT item_name, count(*) FROM detections GROUP BY item_name")
    expected = defaultdict(lambda: [0, 0])
    for label, n in exact:
        key = _fold(label)
        expected[key][0] += n
        expected[key][1] += 1
    got = {r["item_key"]: [r["count"], r["variants"]] for r in enrichment.normalized_item_counts(spark, folder).collect()}
    assert got == dict(expected)


def test_location_item_pivot_cells_equal_counts(spark, folder):
    wide = enrichment.location_item_pivot(spark, folder)
    long = {(r[0], r[1]): r[2] for r in enrichment.item_counts_by_location_name(spark, folder).collect()}
    labels = sorted({k[1] for k in long})
    assert wide.columns[0] == "geographical_location" and len(wide.columns) == len(labels) + 1
    rows = wide.collect()
    assert len(rows) == len({k[0] for k in long})
    for r in rows:
        for i, label in enumerate(labels):
            assert r[i + 1] == long.get((r[0], label), 0)
    total = duckdb_rows(folder, "SELECT count(*) FROM detections")[0][0]
    assert sum(sum(r[1:]) for r in rows) == total


def test_approx_top_items_within_error(spark, folder):
    exact = dict(duckdb_rows(folder, "SELECT item_name, count(*) FROM detections GROUP BY item_name"))
    n = sum(exact.values())
    third = sorted(exact.values(), reverse=True)[2]
    got = {r[0]: r[1] for r in enrichment.approx_top_items(spark, folder).collect()}
    assert len(got) == min(3, len(exact))
    for label, est in got.items():
        assert abs(est - exact[label]) <= 0.001 * n
        assert exact[label] >= third - 0.002 * n
    for label, c in exact.items():
        if c > third + 0.002 * n:
            assert label in got


def test_approx_distinct_cameras_close(spark, folder):
    exact = dict(duckdb_rows(folder, "SELECT geographical_location_oid, count(DISTINCT video_camera_oid) FROM detections GROUP BY 1"))
    got = {r[0]: r[1] for r in activity.approx_distinct_cameras_per_location(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, c in exact.items():
        assert abs(got[k] - c) <= max(1, 0.05 * c)


def test_quarantine_and_sanitize_partition_identities(spark, folder):
    valid = duckdb_rows(folder, "WITH " + messages.VALID_MESSAGES_CTE + " SELECT topic, msg_partition, msg_offset FROM v")
    every = duckdb_rows(folder, "SELECT DISTINCT topic, msg_partition, msg_offset FROM camera_messages")
    bad = messages.quarantine_camera_messages(spark, folder).collect()
    ids = [(r[0], r[1], r[2]) for r in bad]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(every) - set(valid)
    assert all(r["reason"] for r in bad)


def test_arrival_delay_percentiles_rank_error(spark, folder):
    delays = duckdb_rows(
        folder,
        "WITH " + messages.VALID_MESSAGES_CTE + """
        SELECT CAST(msg_ts AS DATE), epoch(msg_ts) - timestamp_detected FROM v""",
    )
    by_day = defaultdict(list)
    for day, d in delays:
        by_day[day].append(float(d))
    got = messages.message_arrival_delay_percentiles(spark, folder).collect()
    assert {r["arrival_date"] for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r["arrival_date"]])
        m = len(values)
        assert r["messages"] == m
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (q, v)
            target = q * m
            assert min(abs(i + 1 - target) for i in ranks) <= max(1, 0.01 * m)


def test_stream_dedupe_keeps_only_valid_tuples_once(spark, folder):
    out = [tuple(r) for r in streams.stream_dedupe_within_watermark(spark, folder).collect()]
    valid = set(duckdb_rows(folder, streams.SANITIZE_CAMERA_MESSAGES_SQL))
    assert len(out) == len(set(out))
    assert set(out) == valid


def test_location_name_variants_against_python(spark, folder):
    from sightline.plans import mapping

    rows = duckdb_rows(folder, "SELECT geographical_location_oid, geographical_location, seq FROM locations")
    per = defaultdict(lambda: [0, -1])
    for k, name, seq in rows:
        if k is None:
            continue
        per[(k, name)][0] += 1
        per[(k, name)][1] = max(per[(k, name)][1], seq)
    current = defaultdict(lambda: -1)
    for (k, _), (_, last) in per.items():
        current[k] = max(current[k], last)
    groups = defaultdict(list)
    for (k, name), (n, last) in per.items():
        groups[(k, _fold(name))].append((name, n, last))
    expected = set()
    for (k, key), members in groups.items():
        if len(members) >= 2:
            for name, n, last in members:
                expected.add((k, key, name, n, len(members), last == current[k]))
    got = {tuple(r) for r in mapping.location_name_variants(spark, folder).collect()}
    assert got == expected
    assert got  # the data holds such spellings


def test_stream_quarantine_reason_counts_equal_batch(spark, folder):
    from collections import Counter

    streamed = {r["reason"]: r["messages"] for r in streams.stream_quarantine_reason_counts(spark, folder).collect()}
    batch = Counter(r["reason"] for r in messages.quarantine_camera_messages(spark, folder).collect())
    assert streamed == dict(batch)
    every = duckdb_rows(folder, "SELECT count(DISTINCT (topic, msg_partition, msg_offset)) FROM camera_messages")[0][0]
    valid = duckdb_rows(folder, "WITH " + messages.VALID_MESSAGES_CTE + " SELECT count(*) FROM v")[0][0]
    assert sum(streamed.values()) == every - valid
