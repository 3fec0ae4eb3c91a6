"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_COMPLETE_ISO = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
_ANY_ISO = (
    r"^\s*(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)? ?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"
)


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period since the Unix epoch; negative before the epoch."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp for a period index from `period_number`."""
    return F.timestamp_seconds(period_index * period_seconds)


def utc_minute(time: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return period_start(period_number(time, MINUTE), MINUTE)


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_number(time, HOUR), HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or timestamp, defaulting to UTC. Return null for other input.

    A plain cast is too lenient: it parses ``12:00`` as noon on the day the job runs.
    """
    upper = F.upper(text)
    extended = F.regexp_replace(upper, _ANY_ISO, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = F.regexp_replace(extended, r"(?<=[T:.])(?!\d)", "00")
    with_zone = F.regexp_replace(zero_filled, r"(\.\d+)$", "$1Z")
    normalized = F.when(text.rlike(_COMPLETE_ISO), text).when(
        upper.rlike(_ANY_ISO), with_zone
    )
    return normalized.try_cast("timestamp_ltz")


def format_iso(time: Column) -> Column:
    """Format a timestamp like ``2025-01-31T08:00:00+00:00``, including microseconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(utc_string, F.lit(" "), F.lit("T")),
        F.when(micros == 0, "").otherwise(fraction),
        F.lit("+00:00"),
    )
