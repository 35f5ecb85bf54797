from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    BASE_TIME,
    BASE_EPOCH_SECONDS,
    INF,
    NAN,
    evaluate_column,
    frame,
    settings,
)
from tradelake.functions import times
from tradelake.operators.normalize import with_utc_times

# This wall-clock time falls in a DST gap in New York, the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

VALID_TIME_CASES = {
    "2025-03-04": datetime(2025, 3, 4),
    "2025-03-04T07:00:00": datetime(2025, 3, 4, 7),
    "2025-03-04 07:00": datetime(2025, 3, 4, 7),
    "2025-03-04T07:00Z": datetime(2025, 3, 4, 7),
    "2025-03-04T07:00:00+05:30": datetime(2025, 3, 4, 1, 30),
    "2025-03-04T22:00:00-0500": datetime(2025, 3, 5, 3),
    "2025-03-04T07:00:00.1234569+02": datetime(2025, 3, 4, 5, 0, 0, 123456),
    "2025-03-09T02:30:00": DST_GAP_TIME,
    "20240102": datetime(2024, 1, 2),
    "Jan 1 2024": BASE_TIME,
    "dec 31, 2024": datetime(2024, 12, 31),
    "1704067200": BASE_TIME,
    "1704067200.0": BASE_TIME,
    "1704067200.9999999": datetime(2024, 1, 1, 0, 0, 0, 999999),
    "14": datetime(1970, 1, 1, 0, 0, 14),
    "-1.5": datetime(1969, 12, 31, 23, 59, 58, 500000),
    "0001-01-01": datetime.min,
    "9999-12-31T23:59:59.999999": datetime.max,
}
# Synthetic test data: invalid, truncated and out-of-range timestamps.
INVALID_TIME_STRINGS = [
    *(
        None,
        "",
        "pending",
        "2025-03",
        "2025-02-30",
        "20250230",
        "Feb 30 2025",
        "Foo 3 2025",
        "0000-00-00",
    ),
    *(
        "2025-03-04T25:61:00",
        "2025-03-04-05",
        "2025-03-04T07:00:00 later",
        "2025-03-04\n",
        "0000-12-31",
    ),
    *("9999-12-31T23:00:00-05:00", "253402300800", "9" * 40, "NaN"),
]


def test_parse_time_accepts_all_supported_formats(spark):
    assert evaluate_column(
        spark, "x string", zip(VALID_TIME_CASES), times.parse_time("x")
    ) == list(VALID_TIME_CASES.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_returns_null_for_invalid_input(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column(
            spark, "x string", zip(INVALID_TIME_STRINGS), times.parse_time("x")
        ) == [None] * len(INVALID_TIME_STRINGS)


def test_format_iso_timestamp_omits_zero_fractional_seconds(spark):
    timestamps = [DST_GAP_TIME, datetime(2025, 3, 4, 7, 0, 0, 250000), None]
    iso_strings = evaluate_column(
        spark, "x timestamp_ntz", zip(timestamps), times.format_iso_timestamp("x")
    )
    assert iso_strings == [
        "2025-03-09T02:30:00+00:00",
        "2025-03-04T07:00:00.250000+00:00",
        None,
    ]


def test_format_iso_timestamp_round_trips(spark):
    timestamps = list(VALID_TIME_CASES.values())
    assert (
        evaluate_column(
            spark,
            "x timestamp_ntz",
            zip(timestamps),
            times.parse_time(times.format_iso_timestamp("x")),
        )
        == timestamps
    )


def test_epoch_seconds_floors_fractional_seconds(spark):
    timestamps = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1970, 1, 1, 0, 0, 1, 999999),
    ]
    assert evaluate_column(
        spark, "x timestamp_ntz", zip(timestamps), times.epoch_seconds("x")
    ) == [1741487400, -1, 1]


def test_truncate_to_millis(spark):
    truncated = evaluate_column(
        spark,
        "x timestamp_ntz",
        [(BASE_TIME.replace(microsecond=250999),)],
        times.truncate_to_millis("x"),
    )
    assert truncated == [BASE_TIME.replace(microsecond=250000)]


def test_time_columns_are_converted_by_type_and_name(spark):
    schema = "time string, time_msc bigint, time_setup int, time_done timestamp, day date, ticket bigint"
    row = (
        "Jan 1 2024",
        BASE_EPOCH_SECONDS * 1000,
        BASE_EPOCH_SECONDS,
        BASE_TIME.replace(tzinfo=UTC),
        date(2024, 1, 1),
        7,
    )
    converted_df = with_utc_times(
        with_utc_times(frame(spark, schema, [row])), ["day", "absent"]
    )
    assert tuple(converted_df.first()) == (*[BASE_TIME] * 5, 7)


def test_out_of_range_epoch_values_become_null(spark):
    df = frame(
        spark,
        "time bigint, time_done double",
        [(2**63 - 1, NAN), (-(2**63), INF), (9214646400, 1e18)],
    )
    assert with_utc_times(df).dropna(how="all").isEmpty()


def test_time_arguments_are_normalized_to_utc(spark):
    assert (
        times.to_utc("2024-01-01T09:00+09:00") == times.to_utc(BASE_TIME) == BASE_TIME
    )
    assert (
        spark.range(1).select(times.utc_literal(DST_GAP_TIME)).first()[0]
        == DST_GAP_TIME
    )
    with pytest.raises(ValueError, match="unreadable date"):
        times.to_utc("yesterday")
    with pytest.raises(ValueError, match="lies after"):
        times.in_time_range(col("time"), "2024-01-02", "2024-01-01")
