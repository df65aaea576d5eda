"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_start(instant: Column, length: timedelta) -> Column:
    """Floor `instant` to the start of its period, with periods aligned to the Unix epoch."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(length))))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    one_day = timedelta(days=1)
    epoch_days = unix_seconds(period_start(instant, one_day)) / one_day.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))
