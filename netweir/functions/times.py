"""UTC time arithmetic on epoch values, so results are independent of the session time zone."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from netweir.timerange import (
    DAY,
    EPOCH,
    HOUR,
    SECOND,
    MICROSECOND,
    epoch_seconds,
    to_utc,
)


def timestamp_lit(dt: datetime) -> Column:
    return F.lit(to_utc(dt))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its time bucket of length `interval`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def periods_since_epoch(timestamp: Column | str, interval: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (interval // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def local_midnight(date: Column, time_zone: str) -> Column:
    """Return the start-of-day timestamp for `date` in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(date).cast("long") * (DAY // SECOND)), time_zone
    )


def format_local_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Format a timestamp as ISO 8601 with the time zone's offset, such as '2025-03-09T00:00:00-05:00'."""
    json_options = {
        "timeZone": time_zone,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx",
    }
    # Unlike date_format, to_json accepts an explicit time zone.
    return F.btrim(F.to_json(F.array(timestamp), json_options), F.lit('["]'))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(periods_since_epoch(timestamp, HOUR), F.lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(utc_date(timestamp)) >= calendar.SATURDAY


def column_as_timestamp(df: DataFrame, column: str) -> Column:
    """Return a date or timestamp column of `df` as a timestamp, converting dates to midnight UTC."""
    if isinstance(df.schema[column].dataType, DateType):
        return F.timestamp_seconds(F.unix_date(column).cast("long") * (DAY // SECOND))
    return F.col(column)


def null_to_epoch(timestamp: Column) -> Column:
    """Replace null timestamps with the Unix epoch, so a missing signal is treated as maximally stale."""
    return F.coalesce(timestamp, timestamp_lit(EPOCH))


def age_seconds(timestamp: Column | str, as_of: datetime) -> Column:
    """Return `as_of - timestamp`, with both truncated to whole seconds. Negative for future timestamps."""
    return epoch_seconds(as_of) - F.unix_seconds(timestamp)
