"""Date and timestamp expressions in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
    when,
)

from articleflow.functions.expressions import floor_div

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)\z"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, for buckets of length ``interval`` counted from the epoch."""
    return floor_div(unix_micros(instant), micros(interval))


def floor_time(instant: Column | str, interval: timedelta) -> Column:
    return timestamp_micros(time_bucket(instant, interval) * micros(interval))


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits unless they are all zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast(
        "string"
    )
    return translate(
        when(datetime_str.contains("."), rpad(datetime_str, 26, "0")).otherwise(
            datetime_str
        ),
        " ",
        "T",
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fraction and offset (default UTC). Return null if invalid."""
    offset_str = regexp_extract(text, _ZONE_OFFSET_PATTERN, 1)
    datetime_str = regexp_replace(text, _ZONE_OFFSET_PATTERN, "")
    parsed_as_utc = concat(
        datetime_str, when(datetime_str.contains("T"), "Z").otherwise("T00:00:00Z")
    ).try_cast("timestamp")
    minutes = substring(offset_str, 2, 2).cast("long") * 60 + substring(
        offset_str, 5, 2
    ).cast("long")
    offset_minutes = (
        when(offset_str.startswith("-"), -minutes)
        .when(offset_str.startswith("+"), minutes)
        .otherwise(0)
    )
    instant = timestamp_micros(
        unix_micros(parsed_as_utc) - offset_minutes * micros(timedelta(minutes=1))
    )
    return when(text.rlike(_ISO_INSTANT_PATTERN), instant)


def is_unparseable_date(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed by ``parse_instant``."""
    return text.isNotNull() & parse_instant(text).isNull()
