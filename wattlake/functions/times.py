"""Timestamp parsing, truncation and formatting helpers.

Energy and capacity times are wall-clock values (``timestamp_ntz``) and event times are instants
(``timestamp``). ``date_trunc``, ``date_format`` and casts between the two types all use the session
time zone, which shifts values around daylight saving transitions. These helpers are independent
of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_WALL_CLOCK_PATTERN = rf"^ *{_DATETIME_PATTERN} *\z"
_INSTANT_PATTERN = rf"^ *({_DATETIME_PATTERN})(Z|[+-]\d\d:\d\d)? *\z"


def parse_wall_clock(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH[:mm[:ss[.fraction]]]`` with no offset. Return null for other input."""
    text = as_column(text)
    return F.when(text.rlike(_WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_instant(text: ColumnLike) -> Column:
    """Parse an ISO timestamp ending in ``Z``, ``[+-]HH:mm`` or no offset (UTC). Null if invalid."""
    # The cast only accepts an offset after seconds, so expand the time to its full form first.
    local_time = (
        F.regexp_extract(text, _INSTANT_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .cast("string")
    )
    offset = F.regexp_extract(text, _INSTANT_PATTERN, 2)
    return F.concat(local_time, F.lit(" UTC"), F.replace(offset, F.lit("Z"))).try_cast(
        "timestamp"
    )


def wall_clock_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def instant_literal(dt: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a ``timestamp`` literal."""
    return F.lit(f"{dt.isoformat()}Z").cast("timestamp")


def hours(num_hours: Column | float) -> Column:
    """Return an interval of ``num_hours`` hours for arithmetic on wall-clock timestamps."""
    return F.expr("INTERVAL 1 HOUR") * num_hours


def utc_clock(instant: ColumnLike) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC date of an instant."""
    return F.to_date(utc_clock(instant))


def month_start(date: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def day_of_month_bit(date: ColumnLike) -> Column:
    """Encode the day of the month as a bit flag. Aggregate with ``bit_or`` for an exact bitset."""
    return F.call_function("shiftleft", F.expr("1L"), F.dayofmonth(date))


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + hours(F.hour(timestamp))


def whole_hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole hours between two wall-clock timestamps."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def clock_hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional hours between two wall-clock timestamps."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional hours between two instants."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def format_iso_timestamp(instant: ColumnLike, offset: str = "") -> Column:
    """Format an instant in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, followed by ``offset``."""
    text = F.replace(utc_clock(instant).cast("string"), F.lit(" "), F.lit("T"))
    micros = F.lpad(F.pmod(F.unix_micros(instant), 1_000_000).cast("string"), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), micros, F.lit(offset))


def format_compact_timestamp(instant: ColumnLike) -> Column:
    """Format an instant in UTC as ``yyyyMMdd_HHmmss``, for names that sort chronologically."""
    truncated_text = F.substring_index(utc_clock(instant).cast("string"), ".", 1)
    return F.translate(truncated_text, " -:", "_")
