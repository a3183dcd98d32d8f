"""Column expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert NTZ values through the session time zone,
which shifts them around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# An ISO 8601 date with an optional time (group 1). Z or a UTC offset (group 2) is only allowed after a time.
_ISO_TIME_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?))"
    r"(?:Z|([+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def day_of(time: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return F.to_date(time)


def day_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return day_of(time).cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(time), day_start(time))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole microseconds, negative if ``end`` is earlier."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, or null if invalid. A missing offset is treated as UTC."""
    local_time = F.replace(
        F.regexp_extract(text, _ISO_TIME_PATTERN, 1), F.lit(","), F.lit(".")
    ).try_cast("timestamp_ntz")
    offset_hhmm = F.rpad(
        F.replace(F.regexp_extract(text, _ISO_TIME_PATTERN, 2), F.lit(":")), 5, "0"
    ).cast("int")
    hours = F.call_function("div", offset_hhmm, F.lit(100))
    minutes = offset_hhmm % 100
    return local_time - F.make_dt_interval(F.lit(0), hours, minutes)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null for 0 (the feed's "unknown") and outside years 1 to 9999."""
    nonzero_seconds = F.nullifzero(seconds)
    return F.when(
        nonzero_seconds.between(*_EPOCH_SECONDS_RANGE),
        F.timestamp_add("SECOND", nonzero_seconds, time_literal(EPOCH)),
    )
