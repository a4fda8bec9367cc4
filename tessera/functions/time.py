"""Time helpers computed from epoch values, independent of the session time zone.

Operational feeds carry epoch seconds (0 = the step did not happen), epoch
milliseconds, or zoned timestamps.  Dates derived here are plain calendar
arithmetic on those numbers, so a job gives the same days whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_ms_day(millis) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(millis) / (SECONDS_PER_DAY * 1000)).cast("int"))


def ts_seconds(ts) -> Column:
    """Epoch seconds of a zoned timestamp."""
    return F.unix_seconds(_col(ts))


def utc_day(ts) -> Column:
    """UTC calendar date of a zoned timestamp."""
    return epoch_day(F.unix_seconds(_col(ts)))


def local_day(seconds, offset_hours) -> Column:
    """Calendar date of epoch seconds shifted by a fixed UTC offset in hours."""
    return epoch_day(_col(seconds) + _col(offset_hours).cast("long") * 3600)


def day_start_seconds(day) -> Column:
    """Epoch seconds of 00:00 UTC of a date."""
    return F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY


def week_start(day) -> Column:
    """Monday on or before a date (ISO weeks)."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def month_start(day) -> Column:
    d = _col(day)
    return F.make_date(F.year(d), F.month(d), F.lit(1))


def iso_week_label(day) -> Column:
    """ISO year-week label such as ``2026-W09``."""
    d = _col(day)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def bucket_seconds(seconds, width: int) -> Column:
    """Start of the ``width``-second bucket holding epoch seconds, as epoch seconds."""
    return F.floor(_col(seconds) / width).cast("long") * width


def bucket_ts(seconds, width: int) -> Column:
    """Start of the ``width``-second bucket holding epoch seconds, as a timestamp."""
    return F.timestamp_seconds(bucket_seconds(seconds, width))


def hour_of_ts(ts) -> Column:
    """A zoned timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(bucket_seconds(F.unix_seconds(_col(ts)), 3600))


def utc_hour_of_ms(millis) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(_col(millis) / 3_600_000), 24).cast("int")


def parse_loose_timestamp(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ISO ``yyyy-MM-ddTHH:mm:ssZ`` text; NULL otherwise."""
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
    )


def between_days(epoch, first: dt.date, last: dt.date, per_second: int = 1) -> Column:
    """Whether an epoch column lies in the UTC days ``first`` to ``last``; a plain range, so scans can skip files by it."""
    start, end = ((d - dt.date(1970, 1, 1)).days * 86400 * per_second for d in (first, last + dt.timedelta(days=1)))
    return (_col(epoch) >= start) & (_col(epoch) < end)
