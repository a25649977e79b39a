"""Validation and decoding of detection payloads carried as JSON text.

A payload is a valid detection when it is one JSON object whose
geographical_location_oid, video_camera_oid, detection_oid and
timestamp_detected are JSON integers (no quotes, fraction or exponent) that
fit BIGINT, INT, INT and INT, and whose item_name is a JSON string; none may be
missing or null, no field name may appear twice, and extra fields are ignored.

Parsing uses Spark's built-in variant type, so it runs inside the JVM with no
Python per row: `try_parse_json` rejects malformed text and repeated field
names, and the variant keeps the JSON kind of every value, so a number sent as
text, a fraction or an exponent is told apart from an integer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The detection fields of a payload, their declared types, in table order.
DETECTION_FIELDS = [
    ("geographical_location_oid", "bigint"),
    ("video_camera_oid", "int"),
    ("detection_oid", "int"),
    ("item_name", "string"),
    ("timestamp_detected", "int"),
]


_V = "__payload_json"


def _f(name: str) -> str:
    return f"__payload_{name}"


def _parsed(df: DataFrame, payload: str, names: list[str]) -> DataFrame:
    """`df` with the parsed payload and its named fields, each a variant; the text is parsed once."""
    base = [F.col(c) for c in df.columns]
    # The parser ignores what follows the first value.  The payload is therefore parsed as the
    # first of two array items: only if it is one whole value is its own hash the second.
    items = F.concat(F.lit("["), F.col(payload), F.lit(","), F.xxhash64(payload), F.lit("]"))
    parsed = df.select(*base, F.try_parse_json(items).alias(_V))
    return parsed.select(
        *base, F.col(_V), *[F.try_variant_get(F.col(_V), f"$[0].{name}", "variant").alias(_f(name)) for name in names]
    )


def _object_checks(payload: str) -> list[tuple[Column, str]]:
    """What keeps a parsed payload from being one JSON object."""
    text = F.col(payload)
    is_object = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    return [
        (text.isNull(), "null payload"),
        (F.col(_V).isNull(), "malformed json or repeated field name"),
        (~is_object | ~F.try_variant_get(F.col(_V), "$[1]", "bigint").eqNullSafe(F.xxhash64(text)), "not a single json object"),
    ]


def _field_checks() -> list[tuple[Column, str]]:
    """What keeps the fields of a detection from being valid."""
    checks = []
    for name, dtype in DETECTION_FIELDS:
        f = F.col(_f(name))
        kind = F.schema_of_variant(f)
        checks.append((f.isNull() | F.is_variant_null(f), f"missing or null {name}"))
        if dtype == "string":
            checks.append((kind != F.lit("STRING"), f"{name} is not a json string"))
        else:
            checks.append((kind != F.lit("BIGINT"), f"{name} is not a json integer"))
            checks.append((F.try_variant_get(f, "$", dtype).isNull(), f"{name} out of {dtype} range"))
    return checks


def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    reason: Column = F.lit(None).cast("string")
    for cond, msg in reversed(checks):
        reason = F.when(cond, F.lit(msg)).otherwise(reason)
    return reason


def decode_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """`df` with five decoded detection columns and `reason` appended.

    The five columns are named and typed as the detections table and are
    NULL unless the payload is valid; `reason` is NULL for a valid payload
    and otherwise a short text naming the first problem found.

    The work is split into stacked projections, each referring only to the
    columns below it: the text is parsed once, each field is taken from the
    parsed value once, and the checks then look at the five small field
    values.  Written as one expression, the nested checks would each parse
    the payload again, since common subexpressions inside conditional
    branches are not shared.
    """
    base = [F.col(c) for c in df.columns]
    fields = _parsed(df, payload, [name for name, _ in DETECTION_FIELDS])
    typed = [F.try_variant_get(F.col(_f(name)), "$", dtype).alias(_f(name)) for name, dtype in DETECTION_FIELDS]
    checked = fields.select(*base, *typed, _first_problem(_object_checks(payload) + _field_checks()).alias("reason"))
    valid = F.col("reason").isNull()
    decoded = F.struct(
        *[F.when(valid, F.col(_f(name))).alias(name) for name, _ in DETECTION_FIELDS], F.col("reason")
    )
    # The decoded columns leave through a one-row generator: a later filter on
    # them cannot be pushed below it, which would inline the parse again.
    return checked.select(*base, F.inline(F.array(decoded)))


def decode_health(df: DataFrame, payload: str = "payload") -> DataFrame:
    """`df` with `video_camera_oid`, `is_heartbeat`, `is_detection` and `firmware` appended.

    A heartbeat is one JSON object without repeated field names whose `type`
    is the string "heartbeat" and whose video_camera_oid is a JSON integer that
    fits INT; `firmware` is its field fw, NULL if that is no string.  A
    detection is a payload that `decode_payload` finds valid.  A payload can be
    both; the camera is NULL if it is neither.
    """
    base = [F.col(c) for c in df.columns]
    names = [name for name, _ in DETECTION_FIELDS]
    fields = _parsed(df, payload, [*names, "type", "fw"])
    camera = F.col(_f("video_camera_oid"))
    text = lambda name: F.when(F.schema_of_variant(F.col(_f(name))) == "STRING", F.try_variant_get(F.col(_f(name)), "$", "string"))
    checked = fields.select(
        *base,
        F.when(F.schema_of_variant(camera) == "BIGINT", F.try_variant_get(camera, "$", "int")).alias("camera"),
        text("type").alias("type"),
        text("fw").alias("fw"),
        _first_problem(_object_checks(payload)).isNull().alias("is_object"),
        _first_problem(_field_checks()).isNull().alias("is_complete"),
    )
    heartbeat = F.col("is_object") & F.coalesce(F.col("type") == "heartbeat", F.lit(False)) & F.col("camera").isNotNull()
    detection = F.col("is_object") & F.col("is_complete")
    decoded = F.struct(
        F.when(heartbeat | detection, F.col("camera")).alias("video_camera_oid"),
        heartbeat.alias("is_heartbeat"),
        detection.alias("is_detection"),
        F.when(heartbeat, F.col("fw")).alias("firmware"),
    )
    # As in decode_payload, the generator keeps filters from being pushed below the parse.
    return checked.select(*base, F.inline(F.array(decoded)))


#: A number sent as text, with or without the prefix that some cameras put before it.
NUMBER_TEXT = r"^(?:cam-)?(-?)0*([0-9]+)$"


def recover_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """`df` with five detection columns read leniently, and `recovered`.

    Like `decode_payload`, but a number may also be sent as text ("123",
    "cam-123"), and a timestamp_detected beyond INT is taken for milliseconds.
    The columns are NULL if the payload still isn't a detection; `recovered` is
    true for payloads that only this reading makes valid.
    """
    base = [F.col(c) for c in df.columns]
    fields = _parsed(df, payload, [name for name, _ in DETECTION_FIELDS])
    values, exact = [], []
    for name, dtype in DETECTION_FIELDS:
        f = F.col(_f(name))
        kind, text = F.schema_of_variant(f), F.try_variant_get(f, "$", "string")
        if dtype == "string":
            values.append(F.when(kind == "STRING", text).alias(_f(name)))
            continue
        written = F.concat(F.regexp_extract(text, NUMBER_TEXT, 1), F.regexp_extract(text, NUMBER_TEXT, 2)).try_cast("bigint")
        number = F.when(kind == "BIGINT", F.try_variant_get(f, "$", "bigint")).when(kind == "STRING", written)
        values.append(number.alias(_f(name)))
        exact.append(kind == "BIGINT")
    is_object = _first_problem(_object_checks(payload)).isNull()
    read = fields.select(*base, *values, is_object.alias("is_object"), reduce(Column.__and__, exact).alias("exact"))
    time = F.col(_f("timestamp_detected"))
    millis = ~time.between(-(1 << 31), (1 << 31) - 1)
    seconds = F.when(millis, (time - F.pmod(time, F.lit(1000))) / 1000).otherwise(time)
    typed = {name: F.col(_f(name)).try_cast(dtype) for name, dtype in DETECTION_FIELDS} | {"timestamp_detected": seconds.try_cast("int")}
    complete = reduce(Column.__and__, (typed[name].isNotNull() for name, _ in DETECTION_FIELDS), F.col("is_object"))
    decoded = F.struct(
        *[F.when(complete, typed[name]).alias(name) for name, _ in DETECTION_FIELDS],
        F.coalesce(complete & (~F.col("exact") | millis), F.lit(False)).alias("recovered"),
    )
    # As in decode_payload, the generator keeps filters from being pushed below the parse.
    return read.select(*base, F.inline(F.array(decoded)))
