"""Parsing the date and time texts of the exports.

Trip exports write ``M/d/yyyy H:mm``; dock readings ``yyyy/MM/dd HH:mm:ss`` (with
an optional fraction of a second); weather ``M/d/yyyy``; the live feed
``yyyy-MM-dd HH:mm:ss``.  Every parser returns null for text it cannot read
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIP_TIME_FORMAT = "M/d/yyyy H:mm"
STATUS_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss[.SSSSSS]"
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c: Column | str) -> Column:
    """Timestamp of a trip start or end text, null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(TRIP_TIME_FORMAT))


def trip_date(c: Column | str) -> Column:
    """Date part of a trip time text (the text before the first blank), month first."""
    return F.try_to_date(F.substring_index(_col(c), " ", 1), "M/d/yyyy")


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day (integers) of a month-first trip time text."""
    d = trip_date(c)
    return F.year(d), F.month(d), F.dayofmonth(d)


def normalise_date(c: Column | str) -> Column:
    """One date from either ``yyyy/M/d`` or ``M/d/yyyy`` text (time part ignored)."""
    day = F.substring_index(_col(c), " ", 1)
    return F.coalesce(F.try_to_date(day, "yyyy/M/d"), F.try_to_date(day, "M/d/yyyy"))


def parse_status_time(c: Column | str) -> Column:
    """Timestamp of a dock reading, null when blank, ``NA`` or impossible."""
    return F.try_to_timestamp(_col(c), F.lit(STATUS_TIME_FORMAT))


def parse_feed_time(c: Column | str) -> Column:
    """Timestamp of a feed ``lastCommunicationTime``, null when absent or unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(FEED_TIME_FORMAT))
