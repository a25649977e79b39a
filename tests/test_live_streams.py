"""Live mapping and archive compaction: arrival order, split into runs and restarts don't change the result."""

from __future__ import annotations

import datetime
import json
import os
import random

import pytest

from sightline import schemas
from sightline.sources.dated import DatedTable
from sightline.streaming import compaction, jobs, live_mapping
from tests.conftest import sorted_rows

UTC = datetime.timezone.utc
START = datetime.datetime(2026, 9, 1, tzinfo=UTC)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _at(minute):
    return START + datetime.timedelta(minutes=minute)


def _message(offset, key, minute):
    """A made-up broker message with one detection."""
    fields = {"geographical_location_oid": key, "video_camera_oid": 1, "detection_oid": offset % 50, "item_name": "cup"}
    payload = json.dumps(fields | {"timestamp_detected": int(_at(minute).timestamp())})
    return "cams", 0, offset, _at(minute), 1, None, payload


def _live_case(seed):
    """Made-up messages and changes whose numbers and times are ordered differently, and the right names."""
    rng = random.Random(seed)
    snapshot = {1: "One", 2: "Two", 3: None}
    messages = [_message(n, rng.randint(1, 5), rng.randrange(60)) for n in range(120)]
    changes = []
    for lsn in range(30):
        op = rng.choice(["insert", "update", "update", "delete"])
        name = None if op == "delete" else rng.choice(["Quay", "quay ", "Gate", None])
        changes.append((lsn, op, rng.randint(1, 4), name, _at(rng.randrange(70))))
    expected = set()
    for message in messages:
        d = json.loads(message[-1])
        known = [c for c in changes if c[2] == d["geographical_location_oid"] and c[4].timestamp() <= d["timestamp_detected"]]
        name = max(known, key=lambda c: c[0])[3] if known else snapshot.get(d["geographical_location_oid"])
        expected.add((*(d[c] for c in schemas.DETECTION_COLUMNS), name))
    return rng, [(k, v, 1) for k, v in snapshot.items()], messages, changes, sorted_rows(expected)


def _live_paths(spark, folder, snapshot):
    paths = [str(folder / x) for x in ("messages", "locations", "changes", "named", "known", "ck")]
    spark.createDataFrame(snapshot, "geographical_location_oid bigint, geographical_location string, seq bigint").write.parquet(paths[1])
    return paths


@pytest.mark.parametrize("seed", [1, 2])
def test_late_changes_correct_written_rows(spark, tmp_path, seed):
    rng, snapshot, messages, changes, expected = _live_case(seed)
    paths = _live_paths(spark, tmp_path, snapshot)
    rng.shuffle(messages)
    rng.shuffle(changes)
    for part in range(2):
        for file in range(2):
            _write(spark, messages[2 * part + file :: 4] + messages[:5], schemas.MESSAGES, paths[0])
            _write(spark, changes[2 * part + file :: 4] + changes[:3], schemas.LOCATION_CHANGES, paths[2])
        _run(live_mapping.enrich_with_live_mapping(spark, *paths, max_files_per_trigger=1))
    assert sorted_rows(live_mapping.read_named_detections(spark, paths[3]).collect()) == expected


def _archive_rows(first, last):
    """Made-up messages over three days, with payloads that are broken, missing or shared."""
    payloads = [None, "{", "", "same", "{}"]
    return [("cams", n % 3, n, _at(n * 97 % 4000), n % 2, None if n % 4 else f"k{n}", payloads[n % 5]) for n in range(first, last)]


def test_compaction_keeps_every_message_while_archiving_goes_on(spark, tmp_path, monkeypatch):
    source, archive, table = (str(tmp_path / x) for x in ("log", "archive", "by_date"))
    archived = lambda: _run(jobs.archive_messages(spark, source, archive, f"{archive}-ck"))
    compact = lambda: compaction.compact_archive(spark, archive, table, f"{table}-ck")
    store = compaction.compacted_archive(table)
    stored = lambda: sorted_rows(store.read(spark).select(*schemas.MESSAGES.names).collect())

    _write(spark, _archive_rows(0, 200) + _archive_rows(0, 20), schemas.MESSAGES, source)
    archived()
    rows = lambda: sorted_rows(spark.read.schema(schemas.MESSAGES).parquet(archive).collect())
    _run(compact())
    assert len(rows()) == 200 and stored() == rows()
    report = compaction.compaction_report(spark, archive, table).collect()
    assert len(report) == 3 and sum(r["messages"] for r in report) == 200
    assert all(r["files_after"] == 1 < r["files_before"] for r in report)

    files = set(store.read(spark).inputFiles())
    _run(compact())
    assert set(store.read(spark).inputFiles()) == files

    # A run that was cut off after its write, made up for the test: the stream takes the batch again.
    _write(spark, _archive_rows(200, 260), schemas.MESSAGES, source)
    archived()
    replace = DatedTable.replace

    def fail(self, *args):
        replace(self, *args)
        raise RuntimeError("cut off, made up for the test")

    monkeypatch.setattr(DatedTable, "replace", fail)
    with pytest.raises(Exception, match="cut off"):
        compact().awaitTermination()
    monkeypatch.setattr(DatedTable, "replace", replace)
    _run(compact())
    assert len(rows()) == 260 and stored() == rows()
