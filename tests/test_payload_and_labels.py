"""Broker payload validation and label folding, on hand-written (made-up) payloads."""

from __future__ import annotations

import datetime

import pytest

from sightline.functions.labels import fold_label
from sightline.functions.payload import decode_payload
from sightline.operators import messages

GOOD = '{"geographical_location_oid": 7, "video_camera_oid": 3, "detection_oid": 11, "item_name": "cup", "timestamp_detected": 1700000000}'

# Made-up broker payloads for the test, each valid or broken in one way.
PAYLOADS = [
    (GOOD, True),
    (GOOD.replace('"cup"', '"cup", "extra": [1, 2]'), True),
    (GOOD.replace("11", '"11"'), False),  # number sent as text
    (GOOD.replace("11", "11.0"), False),  # fraction
    (GOOD.replace("11", "1e1"), False),  # exponent
    (GOOD.replace('"video_camera_oid": 3, ', ""), False),  # missing field
    (GOOD.replace('"cup"', "null"), False),  # null label
    (GOOD.replace('"cup"', "5"), False),  # label not a string
    (GOOD.replace("1700000000", "2147483648"), False),  # outside INT
    (GOOD.replace('"detection_oid": 11', '"detection_oid": 11, "detection_oid": 12'), False),  # repeated name
    (GOOD + " trailing", False),
    (GOOD[:-1], False),  # truncated
    ("[1, 2]", False),
    ("", False),
    (None, False),
]


def test_payload_validation(spark):
    rows = [("t", 0, i, datetime.datetime(2026, 9, 1), 0, None, p) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, ts_type int, msg_key string, payload string")
    decoded = {r["msg_offset"]: r for r in messages.decode_messages(df).collect()}
    for i, (payload, ok) in enumerate(PAYLOADS):
        r = decoded[i]
        assert (r["reason"] is None) == ok, (payload, r["reason"])
        if ok:
            assert (r["geographical_location_oid"], r["video_camera_oid"], r["detection_oid"]) == (7, 3, 11)
            assert r["item_name"] == "cup" and r["timestamp_detected"] == 1700000000
        else:
            assert r["item_name"] is None
    quarantined = messages.quarantine_messages(df.unionByName(df))
    assert quarantined.count() == sum(1 for _, ok in PAYLOADS if not ok)


@pytest.mark.parametrize(
    "raw, folded",
    [
        ("  Cup ", "cup"),
        ("CUP", "cup"),
        ("coffee \t  cup", "coffee cup"),
        ("Café", "café"),  # decomposed accent composes
        ("ＣＵＰ", "cup"),  # full-width letters
        (None, None),
    ],
)
def test_fold_label(raw, folded):
    assert fold_label(raw) == folded


def test_payload_is_one_whole_object(spark):
    # Payloads made up for the test, some with deliberately wrong ends.
    good = '{"geographical_location_oid":1,"video_camera_oid":2,"detection_oid":3,"item_name":"a","timestamp_detected":5}'
    valid = [good, good + "\n", good + "\t ", " \r\n" + good]
    invalid = [good + good, good + " x}", good + ", {}", good + "], {}", f"[{good}]", good + ",", "", "1"]
    rows = spark.createDataFrame([(p,) for p in valid + invalid], "payload string")
    found = decode_payload(rows).where("reason IS NULL").collect()
    assert sorted(r["payload"] for r in found) == sorted(valid)
    assert all(r["item_name"] == "a" for r in found)
