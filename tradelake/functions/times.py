"""UTC timestamps as ``timestamp_ntz``, with conversions to and from epoch numbers and strings.

Several of Spark's time functions (``unix_seconds``, ``timestampdiff``, ``date_format``, ``date_trunc``)
use the session time zone and shift timestamps that fall into a daylight-saving gap. These helpers
avoid that, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    expr,
    find_in_set,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from tradelake.functions.numbers import as_column, floor_div

TimeLike = datetime | str

MILLISECOND = 1_000
SECOND = 1_000_000
HOUR = 3_600 * SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Supported timestamp formats. In _ISO, group 1 is the local time and group 2 is its UTC offset.
_ISO = (
    r"^(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?))"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)
_COMPACT_DATE = r"^(\d{4})(\d\d)(\d\d)\z"
_NAMED_DATE = r"^([A-Za-z]{3}) +(\d\d?),? +(\d{4})\z"
_PLAIN_NUMBER = r"^([+-]?\d++(?:\.\d{0,6})?)\d*\z"


def to_utc(timestamp: TimeLike) -> datetime:
    """Convert a datetime or ISO 8601 string to a naive UTC datetime. Naive input is assumed to be UTC."""
    if isinstance(timestamp, str):
        try:
            timestamp = datetime.fromisoformat(timestamp)
        except ValueError:
            raise ValueError(
                f"unreadable date {timestamp!r}; use ISO 8601, like 2025-03-04T07:00"
            ) from None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_or_now(timestamp: TimeLike | None = None) -> datetime:
    return to_utc(datetime.now(UTC) if timestamp is None else timestamp)


def utc_range(start: TimeLike, end: TimeLike) -> tuple[datetime, datetime]:
    """Convert both bounds to UTC, raising ``ValueError`` if ``start`` is after ``end``."""
    start, end = to_utc(start), to_utc(end)
    if start > end:
        raise ValueError(f"the start {start} lies after the end {end}")
    return start, end


def utc_literal(timestamp: TimeLike) -> Column:
    """Build a UTC timestamp literal. Unlike ``lit``, this does not interpret a datetime in the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(timestamp).isoformat()}'")


def in_time_range(time: Column | str, start: TimeLike, end: TimeLike) -> Column:
    """Check whether ``time`` is between ``start`` and ``end``, inclusive."""
    start, end = utc_range(start, end)
    return as_column(time).between(utc_literal(start), utc_literal(end))


def epoch_micros(time: Column | str) -> Column:
    return call_function(
        "div", as_column(time) - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding down."""
    return floor_div(epoch_micros(time), SECOND)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. Values must already be in range."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def from_epoch(
    value: Column | str, unit: int = SECOND, years: tuple[int, int] = (1, 9999)
) -> Column:
    """Convert an epoch value in units of ``unit`` microseconds to a timestamp, or null if outside ``years``."""
    value = as_column(value)
    start_seconds = int(datetime(years[0], 1, 1, tzinfo=UTC).timestamp())
    end_seconds = int(datetime(years[1], 12, 31, tzinfo=UTC).timestamp()) + 86_400
    units_per_second = SECOND // unit
    in_range = (value >= start_seconds * units_per_second) & (
        value < end_seconds * units_per_second
    )
    return when(
        in_range, from_micros((value * lit(unit).cast("bigint")).cast("bigint"))
    )


def truncate_to_millis(time: Column | str) -> Column:
    return timestamp_add("MICROSECOND", -pmod(epoch_micros(time), MILLISECOND), time)


def parse_time(text: Column | str) -> Column:
    """Parse a string as a UTC timestamp truncated to microseconds, or null if it cannot be parsed.

    Accepts ISO 8601 dates and date-times (UTC unless they have an offset), eight digits as
    ``yyyymmdd``, dates like ``Mar 4 2025``, and other plain numbers as epoch seconds.
    """
    text = as_column(text)

    def parse_micros(local_time: Column) -> Column:
        return epoch_micros(local_time.try_cast("timestamp_ntz"))

    def extract(pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group)

    month = find_in_set(lower(extract(_NAMED_DATE, 1)), lit(_MONTHS)).cast("string")
    named_date = concat_ws("-", extract(_NAMED_DATE, 3), month, extract(_NAMED_DATE, 2))
    seconds = extract(_PLAIN_NUMBER, 1).try_cast("decimal(18,6)")
    epoch_in_zone = concat(lit("1970-01-01T00:00:00UTC"), extract(_ISO, 2)).try_cast(
        "timestamp"
    )
    micros = (
        when(
            text.rlike(_COMPACT_DATE),
            parse_micros(regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")),
        )
        .when(text.rlike(_PLAIN_NUMBER), (seconds * SECOND).cast("bigint"))
        .when(text.rlike(_NAMED_DATE), parse_micros(named_date))
        .otherwise(parse_micros(extract(_ISO, 1)) + unix_micros(epoch_in_zone))
    )
    return from_epoch(micros, unit=1)


def as_timestamp(name: str, data_type: DataType) -> Column:
    """Convert column ``name`` to a UTC timestamp based on its data type. Unparseable values become null.

    Numbers are epoch seconds, or milliseconds if the name ends in ``_msc``. Numbers outside the
    years 1678 to 2261 are treated as invalid, which also catches milliseconds in a seconds column.
    """
    if isinstance(data_type, NumericType):
        return from_epoch(
            name, MILLISECOND if name.endswith("_msc") else SECOND, years=(1678, 2261)
        )
    if isinstance(data_type, StringType):
        return parse_time(name)
    if isinstance(data_type, TimestampType):
        return from_micros(unix_micros(name))
    return col(name).cast("timestamp_ntz")


def format_iso_timestamp(time: Column | str) -> Column:
    """Canonical text like ``2025-03-04T07:00:00+00:00``, with six fraction digits unless all are 0."""
    text = as_column(time).cast("string")
    padded = when(length(text) > 19, rpad(text, 26, "0")).otherwise(text)
    return concat(replace(padded, lit(" "), lit("T")), lit("+00:00"))
