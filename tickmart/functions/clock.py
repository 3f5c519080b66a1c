"""UTC time arithmetic that does not depend on the session time zone.

Spark renders and truncates ``timestamp`` values in the session zone.  The
jobs define days, hours, months and labels in UTC, so these helpers work on
the instant's epoch microseconds instead: the results are the same whatever
``spark.sql.session.timeZone`` says, and they stay plain integer arithmetic
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(ts))


def floor_micros(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value`` (exact for negatives)."""
    return value - F.pmod(value, F.lit(step))


def _floor_div(value: Column, step: int) -> Column:
    """Exact floor division of a whole number that fits a double's 53-bit mantissa."""
    return F.floor(value / F.lit(step)).cast("long")


def epoch_day(ts) -> Column:
    """UTC day number (days since 1970-01-01) of a timestamp."""
    return _floor_div(F.unix_seconds(_col(ts)), 86_400).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def date_text(d) -> Column:
    """A ``date`` as ``yyyy-MM-dd``."""
    return _col(d).cast("string")


def utc_date_text(ts) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd``."""
    return date_text(utc_date(ts))


def date_start(d) -> Column:
    """The instant 00:00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86_400))


def floor_to_minutes(ts, minutes: int) -> Column:
    """Start of the UTC-aligned ``minutes`` bucket holding ``ts`` (aligned to the hour)."""
    return F.timestamp_micros(floor_micros(micros(ts), minutes * MICROS_PER_MINUTE))


def utc_hour_start(ts) -> Column:
    return F.timestamp_micros(floor_micros(micros(ts), MICROS_PER_HOUR))


def utc_month_start(ts) -> Column:
    """First instant of the UTC calendar month holding ``ts``."""
    return date_start(F.trunc(utc_date(ts), "month"))


def _clock_from_seconds(secs: Column) -> Column:
    second_of_day = F.pmod(secs, F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        _floor_div(second_of_day, 3600),
        F.pmod(_floor_div(second_of_day, 60), F.lit(60)),
        F.pmod(second_of_day, F.lit(60)),
    )


def _date_from_seconds(secs: Column) -> Column:
    return F.date_from_unix_date(_floor_div(secs, 86_400).cast("int")).cast("string")


def utc_clock_text(ts) -> Column:
    """UTC time of day as ``HH:mm:ss``."""
    return _clock_from_seconds(F.unix_seconds(_col(ts)))


def utc_text(ts) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.concat(_date_from_seconds(secs), F.lit(" "), _clock_from_seconds(secs))


def interval_label(ts, minutes: int | Column) -> Column:
    """``(t - N) as yyyy-MM-dd HH:mm:ss - (t + N) as HH:mm:ss``, both in UTC.

    The end carries no date, so a label that crosses midnight wraps, exactly
    as the published marts have always shown it.
    """
    secs = F.unix_seconds(_col(ts))
    width = F.lit(minutes) * F.lit(60)
    lo, hi = secs - width, secs + width
    return F.when(
        secs.isNotNull(),
        F.concat(_date_from_seconds(lo), F.lit(" "), _clock_from_seconds(lo), F.lit(" - "), _clock_from_seconds(hi)),
    )


# Text time formats accepted from bronze files and provider responses.
ISO_OFFSET_PATTERNS = ["yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX"]


def parse_utc(text, pattern: str) -> Column:
    """Parse zone-less text as a UTC instant; NULL when it does not match."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+00:00")), F.lit(pattern + "XXX"))


def parse_utc_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` as midnight UTC; NULL when it does not match."""
    return F.try_to_timestamp(
        F.concat(_col(text), F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )


def parse_bar_time(text) -> Column:
    """Bar time from text: ``yyyy-MM-dd HH:mm:ss`` (UTC), ISO-8601 with an
    offset (converted to UTC) or ``yyyy-MM-dd`` (midnight UTC)."""
    t = _col(text)
    return F.coalesce(
        parse_utc(t, "yyyy-MM-dd HH:mm:ss"),
        *[F.try_to_timestamp(t, F.lit(p)) for p in ISO_OFFSET_PATTERNS],
        parse_utc_date(t),
    )
