"""Time expressions.  The session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    From 0.9 s to 4.1 s this is 4: both instants are truncated to whole
    seconds before subtracting.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day`` (``dayofweek`` is 1 for Sunday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def day_start(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.to_timestamp(day)


def parse_yyyymmdd(text: Column) -> Column:
    """``20260301`` to midnight UTC of that day; NULL when unreadable."""
    return F.try_to_timestamp(text, F.lit("yyyyMMdd"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 instants such as ``2026-03-01T00:00:00Z``; NULL when unreadable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
