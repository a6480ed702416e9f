"""Event-time expressions.

Event times travel as epoch milliseconds. They become Spark TIMESTAMPs only
through epoch arithmetic, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and 9999-12-31 23:59:59.999 UTC,
# the range a Spark TIMESTAMP can hold.
MIN_EVENT_MILLIS = -62135596800000
MAX_EVENT_MILLIS = 253402300799999


def millis_in_range(millis: Column) -> Column:
    """True when epoch milliseconds fall in years 1 to 9999, NULL when NULL."""
    return millis.between(MIN_EVENT_MILLIS, MAX_EVENT_MILLIS)


def event_time_from_millis(millis: Column) -> Column:
    """TIMESTAMP of epoch milliseconds in years 1 to 9999, otherwise NULL."""
    return F.when(millis_in_range(millis), F.timestamp_millis(millis))


def floor_to_seconds(ts: Column) -> Column:
    """Floor a TIMESTAMP to whole seconds (towards minus infinity)."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def utc_readable_seconds(millis: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of floor(millis / 1000) seconds in UTC.

    Built from integer day and time-of-day parts: formatting a timestamp
    would pass through the session time zone, which shifts wall-clock times
    that fall into a daylight-saving gap of that zone.
    """
    seconds = F.floor(millis.cast("decimal(20,0)") / F.lit(1000))
    days = F.floor(seconds / F.lit(86_400))
    of_day = (seconds - days * F.lit(86_400)).cast("int")

    def two_digits(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two_digits(F.floor(of_day / 3600)),
        two_digits(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        two_digits(F.pmod(of_day, F.lit(60))),
    )
    return F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "), clock)


def parse_readable_seconds(text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss.SSS`` text read as UTC, or NULL.

    The milliseconds are ignored; text in any other shape, or naming a date
    or time that does not exist, gives NULL.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z")

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    instant = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        part(18, 2).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when(shaped, F.unix_seconds(instant))
