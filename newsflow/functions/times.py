"""Feed timestamp parsing and date arithmetic, in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    get,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    rtrim,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from newsflow.functions.values import ColumnOrName, let

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"\A *((?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?) *\z"
)


def _extract_iso_string(text: ColumnOrName) -> Column:
    """Return the trimmed text if it matches the ISO 8601 date or timestamp format, else null."""
    return get(regexp_extract_all(text, lit(_ISO_TIMESTAMP_PATTERN), 1), 0)


def parse_local_date(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring its UTC offset; null if invalid."""
    return substring(_extract_iso_string(text), 1, 10).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a timestamp, returning null instead of failing if invalid.

    A missing time defaults to midnight and a missing offset to UTC. Spark's built-in cast is too
    lenient for feed data: it accepts "2024" and "12:30" as timestamps.
    """

    def parse_iso(iso: Column) -> Column:
        has_time = length(iso) > 10
        sign = substring(iso, -6, 1)
        has_offset = has_time & sign.isin("+", "-")
        local_datetime = (
            when(has_offset, left(iso, length(iso) - 6))
            .when(has_time, rtrim(iso, lit("Z")))
            .otherwise(concat(iso, lit("T00:00:00")))
        )
        local_as_utc = concat(local_datetime, lit("Z")).try_cast("timestamp")
        minutes = substring(iso, -5, 2).cast("int") * 60 + substring(iso, -2, 2).cast(
            "int"
        )
        offset_minutes = (
            when(~has_offset, 0).when(sign == "+", minutes).otherwise(-minutes)
        )
        return shift_timestamp(local_as_utc, MINUTE, times=-offset_minutes)

    return let(_extract_iso_string(text), parse_iso)


def shift_timestamp(
    timestamp: ColumnOrName, step: timedelta, times: Column | int = 1
) -> Column:
    """Add `times * step` of elapsed time to the timestamp, unaffected by DST transitions."""
    micros = lit(step // MICROSECOND).cast("long") * times
    return timestamp_micros(unix_micros(timestamp) + micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def epoch_period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return pmod(epoch_period_index(timestamp, HOUR), 24).cast("int")


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format the timestamp in UTC, preserving nulls.

    `pattern` is a Spark datetime pattern and must not contain commas.
    """
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return trunc(day, "month")


def calendar_window(partition_key: str, date_column: str) -> WindowSpec:
    """Return a per-key window ordered by date, in which `rangeBetween` counts calendar days.

    Use it only on daily aggregates, so each key has one row per day regardless of article volume.
    """
    return Window.partitionBy(partition_key).orderBy(unix_date(date_column))
