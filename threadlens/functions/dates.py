"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """The instant that many (whole or fractional) seconds after 1970-01-01 UTC."""
    return F.timestamp_micros(F.round(_col(epoch_seconds) * 1_000_000).cast("long"))


def post_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_instant(wall_time: Column | str) -> Column:
    """The instant of a zoneless time that is meant in UTC, whatever the session's zone."""
    local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall_time)
    return local.cast("timestamp")
