"""Typed values out of raw landed text, and UTC calendar helpers.

Landed files carry numbers and times as text: blanks, ``NaN``, ``n/a``,
``1,204``, ``12k``, padded values and several timestamp layouts.  Every
parser here validates the text with a pattern first and then casts with
``try_cast``, so dirty input becomes NULL instead of failing the job, and
everything stays a JVM expression inside whole-stage code generation.

Timestamps are instants.  Calendar parts and dates are taken in UTC
whatever the session time zone is, by arithmetic on epoch microseconds:
no shift through a local wall clock, so daylight-saving gaps cannot move a
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of raw text before parsing.
WHITESPACE = " \t\n\r\f\x0b"

# An optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal literal with optional fraction and exponent (no NaN, Infinity or suffixes).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted event-time layouts: yyyy-MM-dd HH:mm:ss, optional fraction,
# 'T' instead of the space, optional trailing Z (always UTC).
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with white space removed from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_integer(c, sql_type: str = "bigint", trim: bool = True) -> Column:
    """Integer text (optional sign and digits) as ``sql_type``; anything else is NULL."""
    t = trimmed(c) if trim else _col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(sql_type))


def parse_decimal(c, sql_type: str = "double", trim: bool = True) -> Column:
    """Decimal-literal text as ``sql_type`` (float/double/decimal); anything else is NULL."""
    t = trimmed(c) if trim else _col(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(sql_type))


def parse_event_time(c) -> Column:
    """UTC timestamp text in the accepted layouts as a timestamp; else NULL.

    Impossible dates (month 13, 30 February, year 0) are NULL as well.
    """
    t = _col(c)
    iso = F.concat(F.regexp_replace(F.regexp_replace(t, " ", "T"), "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(EVENT_TIME_TEXT), iso.try_cast("timestamp"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_time_of_day(ts, unit_micros: int, modulo: int) -> Column:
    """A UTC clock field: whole ``unit_micros`` units of the day, modulo ``modulo``."""
    of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return F.pmod(F.floor(of_day / F.lit(unit_micros)), F.lit(modulo)).cast("int")


def utc_hour(ts) -> Column:
    return utc_time_of_day(ts, 3_600_000_000, 24)


def utc_minute(ts) -> Column:
    return utc_time_of_day(ts, 60_000_000, 60)


def utc_second(ts) -> Column:
    return utc_time_of_day(ts, 1_000_000, 60)


def utc_iso_millis(ts) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS`` in UTC, fraction truncated to milliseconds."""
    def two(c):
        return F.lpad(c.cast("string"), 2, "0")
    millis = F.lpad(utc_time_of_day(ts, 1_000, 1000).cast("string"), 3, "0")
    text = F.concat(utc_date(ts).cast("string"), F.lit("T"), two(utc_hour(ts)), F.lit(":"), two(utc_minute(ts)),
                    F.lit(":"), two(utc_second(ts)), F.lit("."), millis)
    return F.when(_col(ts).isNotNull(), text)


def add_elapsed(ts, seconds: float) -> Column:
    """The instant ``seconds`` of elapsed time after ``ts`` (days are 86,400 s, whatever the zone)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * 1_000_000))))


def utc_timestamp_literal(text: str) -> Column:
    """A timestamp literal written as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss[.f]``."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in fractional seconds, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
