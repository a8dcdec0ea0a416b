"""Time conversion and calendar parts.

Log times arrive as epoch milliseconds in UTC. Jobs pin the session time zone
to UTC (see ``cadence.session.use_utc``) before building plans, so the
expressions here read and render wall-clock UTC whatever the machines' zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to an instant (``timestamp``), millisecond precision; NULL gives NULL."""
    return F.timestamp_millis(ms)


def millis_to_wallclock(ms: Column) -> Column:
    """Epoch milliseconds to UTC wall-clock time (``timestamp_ntz``), millisecond precision."""
    return F.timestamp_millis(ms).cast("timestamp_ntz")


def millis_to_whole_seconds(ms: Column) -> Column:
    """Epoch milliseconds to UTC wall-clock time in whole seconds, by integer division.

    The remainder is dropped toward zero, as integer division does, unlike
    ``/`` which keeps the fraction.
    """
    return F.timestamp_seconds(int_div(ms, 1000)).cast("timestamp_ntz")


def int_div(c: Column, d: int) -> Column:
    """Integer division of a long column by a positive constant, truncating toward zero."""
    return ((c - c % F.lit(d)) / F.lit(d)).cast("long")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, computed without any time-zone lookup."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def calendar_parts(ts: Column, sunday: int = 0) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp.

    ``sunday`` picks the weekday numbering: 0 gives Sunday = 0 .. Saturday = 6,
    1 gives Sunday = 1 .. Saturday = 7. The ISO week of 2018-12-31 is 1 while
    its year stays 2018.
    """
    if sunday not in (0, 1):
        raise ValueError("sunday must be 0 or 1")
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": F.dayofweek(ts) - F.lit(1 - sunday),
    }


def iso_utc_text(ms: Column) -> Column:
    """Epoch milliseconds as ISO 8601 text in UTC.

    'yyyy-MM-ddTHH:mm:ss', followed by '.' and six fraction digits only when the
    milliseconds are not zero: 1541903636796 gives '2018-11-11T02:33:56.796000'.
    """
    ts = millis_to_timestamp(ms)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        F.pmod(ms, F.lit(1000)) == 0, base
    ).otherwise(F.concat(base, F.date_format(ts, ".SSSSSS")))
