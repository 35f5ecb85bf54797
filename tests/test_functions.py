"""Tests for symbol, timeframe and JSON functions and the terminal's trading rules."""

import json

import pytest
from pyspark.sql.functions import struct

from tests.support import INF, NAN, evaluate_column, frame
from tradelake import Feed
from tradelake.functions import json_text, trading
from tradelake.functions.symbols import clean_symbol, matches_group
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframes


def test_clean_symbol_trims_only_surrounding_unicode_whitespace(spark):
    names = ["\t EURUSD.r\xa0", "us 500", " \xa0", "", None]
    assert evaluate_column(spark, "x string", zip(names), clean_symbol("x")) == [
        "EURUSD.r",
        "us 500",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*USD*", ["EURUSD", "USD_M1"]),
        ("*_*", ["USD_M1"]),
        ("*%", ["A:25%"]),
        ("*\\*", ["A\\B"]),
        ("USD", []),
    ],
)
def test_matches_group_treats_only_asterisk_as_wildcard(spark, pattern, expected):
    symbols = frame(
        spark,
        "symbol string",
        zip(["EURUSD", "eurusd", "USD_M1", "A:25%", "A\\B", None]),
    )
    assert [
        row.symbol for row in symbols.filter(matches_group(pattern)).collect()
    ] == expected


def test_timeframes_resolve_by_name_or_code():
    assert STANDARD_TIMEFRAMES.resolve_all(["h1", "M1", "+16385", " D1 ", 49153]) == [
        16385,
        1,
        16408,
        49153,
    ]
    for unknown in (42, "INVALID", "", "1.0"):
        with pytest.raises(ValueError, match="unknown timeframe"):
            STANDARD_TIMEFRAMES.resolve(unknown)
    with pytest.raises(ValueError, match="at least one"):
        STANDARD_TIMEFRAMES.resolve_all([])


def test_monthly_and_unknown_timeframes_have_null_duration(spark):
    timeframe_info = struct(
        STANDARD_TIMEFRAMES.granularity(), STANDARD_TIMEFRAMES.seconds()
    )
    results = evaluate_column(
        spark,
        "timeframe bigint",
        zip([5, 16388, 16408, 32769, 49153, 45, 2**40]),
        timeframe_info,
    )
    known = [("M5", 300), ("H4", 14400), ("D1", 86400), ("W1", 604800), ("MN1", None)]
    assert list(map(tuple, results)) == [*known, ("45", None), (str(2**40), None)]
    assert evaluate_column(
        spark, "timeframe bigint", [(1,)], Timeframes({}).seconds()
    ) == [None]


def test_standard_timeframes_match_sample_feed(spark, data_root, tmp_path):
    assert (
        Feed(spark, data_root / "sf0.001").timeframes().codes
        == STANDARD_TIMEFRAMES.codes
    )
    assert Feed(spark, tmp_path).timeframes() is STANDARD_TIMEFRAMES


def test_canonical_json_sorts_keys_recursively_and_keeps_nulls(spark):
    schema = (
        "x struct<z: string, m: map<string, int>, a: array<struct<y: int, b: int>>>"
    )
    record = {"z": None, "m": [("k", 1), ("c", 2)], "a": [{"y": 1, "b": 2}]}
    df = frame(spark, schema, [(record,), (None,)])
    json_strings = [
        row[0]
        for row in df.select(
            json_text.to_canonical_json("x", df.schema["x"].dataType)
        ).collect()
    ]
    assert json_strings == ['{"a":[{"b":2,"y":1}],"m":{"c":2,"k":1},"z":null}', None]


def test_canonical_json_distinguishes_non_finite_numbers_from_strings(spark):
    record = {"equity": -INF, "name": "Infinity", "path": '{"equity":"NaN"'}
    df = frame(
        spark, "x struct<equity: double, name: string, path: string>", [(record,)]
    )
    assert (
        json.loads(
            df.select(
                json_text.to_canonical_json("x", df.schema["x"].dataType)
            ).first()[0]
        )
        == record
    )


def test_json_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic examples of malformed broker responses.
    malformed = [
        '{"a":',
        '{"a":1} x',
        '{"a":1},{"b":2}',
        "{'a':1}",
        '{"a":NaN}',
        "[]",
        "[{}]",
        "1",
        "null",
        "",
        None,
    ]
    json_strings = ["{}", ' {"a":[1]}\n', *malformed]
    results = evaluate_column(
        spark, "x string", zip(json_strings), json_text.json_object("x", ["a"]).isNull()
    )
    assert results == [False, False, *[True] * len(malformed)]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (json_text.integer_field, [7, None, None, 7, None, None, None, None]),
        (json_text.number_field, [7.0, 7.0, 1e-7, None, None, None, None, None]),
        (json_text.string_field, [None, None, None, " +7 ", 'a "b"', None, None, None]),
    ],
)
def test_json_fields_are_strictly_typed(spark, read, expected):
    json_strings = [
        json.dumps({"a": value})
        for value in (7, 7.0, 1e-7, " +7 ", 'a "b"', True, None, [7])
    ]
    assert (
        evaluate_column(
            spark,
            "x string",
            zip(json_strings),
            read(json_text.json_object("x", ["a"])["a"]),
        )
        == expected
    )


def test_normalize_volume(spark):
    cases = {
        (0.1, 0.1, 1.0, 0.1): 0.1,
        (0.25, 0.1, 1.0, 0.1): 0.2,
        (0.3, 0.1, 1.0, 0.1): 0.3,
        (0.9, 0.1, 0.5, 0.1): 0.5,
        (0.5, 0.1, 0.34, 0.12): 0.34,
        (2.5, 0.1, 0.0, 0.1): 2.5,
        (2.5, 0.1, NAN, 0.1): 2.5,
        (0.05, 0.1, 1.0, 0.1): 0.0,
        (1.0, 0.0, 1.0, 0.1): 0.0,
        (1.0, 0.1, 1.0, 0.0): 0.0,
        (1.0, NAN, 1.0, 0.1): 0.0,
        (1.0, 0.1, 1.0, INF): 0.0,
        (NAN, 0.1, 1.0, 0.1): 0.0,
        (INF, 0.1, 1.0, 0.1): 0.0,
        (None, 0.1, 1.0, 0.1): 0.0,
    }
    schema = "volume double, volume_min double, volume_max double, volume_step double"
    assert evaluate_column(spark, schema, cases, trading.normalize_volume()) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("bits", "execution", "preferred", "default", "expected"),
    [
        (2, 3, ["IOC", "FOK"], "IOC", "IOC"),
        (1, 3, ["ioc", "fok"], "IOC", "FOK"),
        (0, 4, ["RETURN", "IOC"], "IOC", "RETURN"),
        (0, 5, ["FOK"], "IOC", "FOK"),
        (None, None, ["RETURN", "FOK"], "IOC", "RETURN"),
        (2, 3, ["FOK"], "RETURN", "IOC"),
    ],
)
def test_choose_filling_mode(spark, bits, execution, preferred, default, expected):
    filling_mode = trading.choose_filling_mode(preferred, default)
    assert evaluate_column(
        spark, "filling_mode int, trade_exemode int", [(bits, execution)], filling_mode
    ) == [expected]


def test_rejects_unknown_filling_modes_and_tick_flags(spark):
    with pytest.raises(ValueError, match="unknown filling mode"):
        trading.choose_filling_mode(["SOON"])
    for flags in ("SOME", 0, 128, -5):
        with pytest.raises(ValueError, match="unknown tick flags"):
            trading.has_tick_flags(flags)


def test_spread_ratio_requires_valid_bid_and_ask(spark):
    quotes = [
        (99.0, 101.0),
        (101.0, 99.0),
        (0.0, 1.0),
        (1.0, NAN),
        (INF, 1.0),
        (None, 1.0),
    ]
    assert evaluate_column(
        spark, "bid double, ask double", quotes, trading.spread_ratio()
    ) == [0.02, -0.02, *[None] * 4]
