"""Time helpers that do not depend on the session time zone.

Timestamps are instants; these helpers work on their UTC microseconds so a
job gives the same days and hours whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def plus_seconds(ts: Column, seconds: int | float | Column) -> Column:
    """``ts`` moved forward by ``seconds``."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + (secs.cast("double") * 1_000_000).cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / 1_000_000).cast("long")


def fractional_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR_US).cast("long") * _HOUR_US)


def parse_utc_seconds(text: Column) -> Column:
    """Parse text of exactly ``YYYY-MM-DD HH:MM:SS`` as a UTC instant.

    Anything else (other layouts, zones, padding, impossible dates) is null.
    """
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(exact, parsed)


def with_event_time(
    df,
    column: str,
    fmt: str = "yyyy-MM-dd HH:mm:ss",
    zone: str = "UTC",
    name: str = "event_time",
):
    """Add ``name``: the swipe's own time parsed from text ``column``.

    ``fmt`` is a Spark datetime pattern and ``zone`` the zone the text is
    written in; text that does not parse gives null.
    """
    # The zone is appended to the text, so the session time zone plays no part.
    zoned = F.concat(F.col(column), F.lit(" " + zone))
    return df.withColumn(name, F.try_to_timestamp(zoned, F.lit(fmt + " VV")))
