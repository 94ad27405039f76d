"""Event-time parsing and epoch-aligned time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text the readings may carry: a year, optionally month and day with
# one- or two-digit fields, optionally a time (``T`` or space separated) with
# an optional fraction and a ``Z`` or ``+hh:mm`` offset. Surrounding white
# space is allowed. Spark's own parser is more lenient (time-only text takes
# today's date, zone names and ``+hhmm`` offsets are accepted), so this guard
# keeps only the ISO forms before Spark does the actual parsing.
ISO_INSTANT_PATTERN = (
    r"^\s*\d{4}(?:-\d{1,2}(?:-\d{1,2}(?:[T ]\d{1,2}(?::\d{1,2}(?::\d{1,2}(?:\.\d*)?)?)?"
    r"(?:Z|[+-]\d{2}:\d{2})?)?)?)?\s*$"
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Instant of ISO-8601 text; NULL for anything else, never an error.

    Impossible dates (``2026-02-30``) and ``24:00`` give NULL through
    ``try_to_timestamp``; text without an offset is read in the session time
    zone, which the jobs pin explicitly.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c))


def bucket_start(ts: str | Column, hours: int) -> Column:
    """Start of the ``hours``-long bucket holding ``ts``, aligned to the Unix epoch.

    Pure integer arithmetic on epoch microseconds, so the result does not
    depend on the session time zone; ``pmod`` keeps instants before 1970 in
    the right bucket.
    """
    micros = F.unix_micros(_col(ts))
    width = F.lit(hours * MICROS_PER_HOUR)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def shift_hours(ts: str | Column, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(hours * MICROS_PER_HOUR))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: str | Column) -> Column:
    """Instant of midnight UTC at the start of a date."""
    days = F.unix_date(_col(day)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))
