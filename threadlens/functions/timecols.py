"""Epochs, UTC days and study dates.

Days and times of day are computed arithmetically from epoch seconds, so they are UTC
whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400
THIRTY_DAYS_SECONDS = 30 * SECONDS_PER_DAY
# Epoch values above this are milliseconds rather than seconds.
MILLIS_THRESHOLD = 1e11


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Epoch number (seconds, or milliseconds when above 1e11) as double seconds."""
    c = _c(c).cast("double")
    return F.when(c > F.lit(MILLIS_THRESHOLD), c / 1000.0).otherwise(c)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds or milliseconds to a timestamp."""
    return F.timestamp_micros(F.round(epoch_seconds(c) * 1_000_000).cast("long"))


def utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(epoch_s) / SECONDS_PER_DAY).cast("int"))


def utc_time_of_day(epoch_s: Column | str) -> Column:
    """UTC time of day of epoch seconds as HH:mm:ss."""
    s = F.pmod(F.floor(_c(epoch_s)).cast("long"), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"),
                           (s % 60).cast("int"))


def parse_study_date(c: Column | str) -> Column:
    """US date text such as 4/1/2024 or 04/01/2024 to a date; null when invalid."""
    return F.try_to_date(_c(c), "M/d/yyyy")


def date_start_epoch(d: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(_c(d)).cast("long") * SECONDS_PER_DAY


def parse_post_date(c: Column | str) -> Column:
    """ISO date text (possibly unpadded) to a date; null when invalid."""
    return F.try_to_date(_c(c), "yyyy-M-d")


def seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to a timestamp, keeping microseconds."""
    return F.timestamp_micros(F.round(_c(c).cast("double") * 1_000_000).cast("long"))
