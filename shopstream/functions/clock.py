"""Event time parsing and UTC date arithmetic.

All calculations use epoch values, so results are independent of the session time zone.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    isnotnull,
    lit,
    lpad,
    pmod,
    rlike,
    substring_index,
    timestamp_millis,
    timestamp_seconds,
    translate,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

Unit = Literal["second", "minute", "hour", "day"]

MICROS_PER_SECOND = 1_000_000
SECONDS_PER = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}

# Allowed lateness for events in streaming jobs.
ALLOWED_DELAY_SECONDS = SECONDS_PER["day"]

# Partition columns shared by all datasets partitioned by hour.
HOUR_COLUMNS = ("year", "month", "day", "hour")

# In Java regular expressions, \d matches only ASCII digits.
EPOCH_SECONDS_PATTERN = r"\A\d{1,10}+(?:\.\d{1,6}+)?+\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_YEAR_FROM_1970_PATTERN = r"(?:19[7-9]\d|[2-9]\d{3})"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_FROM_1970_PATTERN}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)


def is_epoch_text(text: Column | str) -> Column:
    """Check whether the entire string is epoch seconds with at most six decimal places."""
    return rlike(text, lit(EPOCH_SECONDS_PATTERN))


def epoch_to_timestamp(text: Column | str) -> Column:
    """Convert a string validated by `is_epoch_text` to a timestamp without losing precision."""
    return timestamp_seconds(_to_column(text).try_cast("decimal(16,6)"))


def epoch_to_second(text: str) -> Column:
    """Convert a string validated by `is_epoch_text` to whole epoch seconds."""
    return substring_index(text, ".", 1).try_cast("bigint")


def timestamp_to_epoch(timestamp: Column | str) -> Column:
    """Format a timestamp as epoch seconds with six decimal places."""
    return format_string(
        "%d.%06d",
        unix_seconds(timestamp),
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)),
    )


def iso_to_timestamp(text: Column) -> Column:
    """The instant of a text like `2021-01-04T09:30:00Z`; null for other forms and impossible dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_fallback_formats(text: Column) -> dict[str, Column]:
    """Return one parsed timestamp column per non-standard client format, null where that format does not match."""
    dot_decimal_text = translate(text, ",", ".")
    return {
        "milliseconds": when(
            text.rlike(_EPOCH_MILLIS_PATTERN), timestamp_millis(text.try_cast("bigint"))
        ),
        "decimal_comma": when(
            text.contains(",") & is_epoch_text(dot_decimal_text),
            epoch_to_timestamp(dot_decimal_text),
        ),
        "iso": iso_to_timestamp(text),
    }


def event_time() -> Column:
    """Return the event timestamp, or null if `date_timestamp` is malformed."""
    return when(is_epoch_text("date_timestamp"), epoch_to_timestamp("date_timestamp"))


def event_second() -> Column:
    """Return the event time in whole epoch seconds, or null if `date_timestamp` is malformed."""
    return when(is_epoch_text("date_timestamp"), epoch_to_second("date_timestamp"))


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round an integer column down to a multiple of `step`."""
    value = _to_column(number)
    return value if step == 1 else value - pmod(value, lit(step))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor_to_multiple(unix_seconds(timestamp), SECONDS_PER["hour"])
    )


def epoch_second_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER["day"]).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_second_to_date(unix_seconds(timestamp))


def hour_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract a timestamp's UTC year, month, day and hour, keyed by `HOUR_COLUMNS`."""
    date = utc_date(timestamp)
    hour = floor(
        pmod(unix_seconds(timestamp), lit(SECONDS_PER["day"])) / SECONDS_PER["hour"]
    ).cast("int")
    return dict(
        zip(
            HOUR_COLUMNS,
            (F.year(date), F.month(date), dayofmonth(date), hour),
            strict=True,
        )
    )


def partition_hour() -> Column:
    """Build the partition's start timestamp from `HOUR_COLUMNS`, returning null if the values are invalid."""
    return try_make_timestamp(*map(col, HOUR_COLUMNS), lit(0), lit(0), lit("UTC"))


def format_hour_path(prefix: str, suffix: str = "") -> Column:
    """Format a row's `HOUR_COLUMNS` as a `yyyy/MM/dd/HH` path with the given prefix and suffix."""
    year, *two_digit_parts = map(col, HOUR_COLUMNS)
    path = concat_ws("/", _zero_pad(year, 4), *map(_zero_pad, two_digit_parts))
    return concat(lit(prefix), path, lit(suffix))


def legacy_bucket_key(timestamp: Column | str) -> Column:
    """The text by which earlier detection runs named an hour, such as `03/12/2020 09:12:00`.

    The month stands where the minutes would, which is why those runs counted per hour.
    """
    year, month, day, hour = hour_parts(timestamp).values()
    return when(
        isnotnull(timestamp),
        format_string("%02d/%02d/%04d %02d:%02d:00", day, month, year, hour, month),
    )


def delay_micros(timestamp: Column | str) -> Column:
    """Return the delay from `timestamp` to `arrived_at` in microseconds, negative for early arrivals."""
    return unix_micros("arrived_at") - unix_micros(timestamp)


def is_on_time(timestamp: Column | str) -> Column:
    """Check whether the arrival delay is between zero and the allowed lateness. False for null timestamps."""
    max_delay_micros = ALLOWED_DELAY_SECONDS * MICROS_PER_SECOND
    return coalesce(delay_micros(timestamp).between(0, max_delay_micros), lit(False))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _zero_pad(number: Column, digits: int = 2) -> Column:
    return lpad(number.cast("string"), digits, "0")
