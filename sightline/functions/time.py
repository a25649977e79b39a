"""Epoch-second conversions that never consult the session time zone.

Detection times are signed 32-bit epoch seconds.  Dates and hour starts are
computed with integer arithmetic on the seconds, so a job gives the same
result whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """The instant `seconds` after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_c(seconds).cast("bigint"))


def epoch_floor(seconds: str | Column, width: int) -> Column:
    """Start (epoch seconds) of the `width`-second bucket holding `seconds`; negatives floor down."""
    s = _c(seconds).cast("bigint")
    return s - F.pmod(s, F.lit(width))


def epoch_hour_start(seconds: str | Column) -> Column:
    """Instant at the start of the UTC hour holding `seconds`."""
    return F.timestamp_seconds(epoch_floor(seconds, SECONDS_PER_HOUR))


def epoch_to_utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of the instant `seconds` after the epoch."""
    return F.date_from_unix_date(F.floor(_c(seconds).cast("bigint") / F.lit(SECONDS_PER_DAY)).cast("int"))


def timestamp_to_utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return epoch_to_utc_date(F.unix_seconds(_c(ts)))
