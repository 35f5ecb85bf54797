import pytest

from tests.support import (
    BASE_TIME,
    BASE_EPOCH_SECONDS,
    NAN,
    make_dataset_df,
    frame,
    collect_sorted_tuples,
    values,
)
from tradelake import MissingDataError, SchemaError
from tradelake.datasets import LEGACY_RATES, RATES, TICKS
from tradelake.jobs.legacy import REJECTED_RATES, import_legacy_rates
from tradelake.operators.normalize import normalize, symbol_list
from tradelake.operators.validation import (
    report_invalid_rows,
    schema_report,
    validate_schema,
)

RAW_BARS_SCHEMA = """time bigint, open double, high double, low double, close double,
    tick_volume int, spread int, real_volume int"""


def test_schema_error_lists_missing_columns_in_sorted_order(spark):
    bars_df = frame(spark, RAW_BARS_SCHEMA, []).drop("spread", "close")
    with pytest.raises(
        SchemaError, match="rates lacks required columns: close, login, spread$"
    ):
        schema_report({RATES: bars_df}, also_required=["login"], strict=True)


def test_dataframe_without_columns_passes_validation(spark):
    empty_df = spark.range(0).drop("id")
    validate_schema(empty_df, TICKS)
    assert normalize(empty_df, TICKS, symbol="EURUSD").columns == []


def test_schema_report_counts_nulls_but_not_nan(spark):
    bars_df = frame(spark, RAW_BARS_SCHEMA, [{"close": NAN}, {"close": None}]).drop(
        "spread"
    )
    report_df = schema_report({RATES: bars_df}).filter(
        "column_name IN ('close', 'spread')"
    )
    assert collect_sorted_tuples(report_df) == [
        ("rates", "close", True, 2, 1),
        ("rates", "spread", False, 2, None),
    ]


def test_normalize_adds_symbol_and_timeframe_only_when_missing(spark):
    normalized_df = normalize(
        frame(spark, RAW_BARS_SCHEMA, [{"time": BASE_EPOCH_SECONDS}]),
        RATES,
        " EURUSD ",
        "h1",
    )
    assert tuple(normalized_df.first())[:3] == ("EURUSD", 16385, BASE_TIME)
    assert (
        normalize(normalized_df, RATES, "GBPUSD", "M1").collect()
        == normalized_df.collect()
    )


def test_symbol_list_preserves_first_seen_order_and_case(spark):
    bars_df = make_dataset_df(
        spark,
        LEGACY_RATES,
        [{"symbol": symbol} for symbol in ("Z ", "a", " ", "\tZ", None, "A")],
    )
    assert collect_sorted_tuples(
        symbol_list(bars_df), "list_position", "symbol", "row_count"
    ) == [(1, "Z", 2), (2, "a", 1), (3, "A", 1)]


def test_legacy_import_deduplicates_bars_and_quarantines_invalid_rows(spark, store):
    keys = [
        ("A", "H1", "2024-01-01"),
        (" A", "+16385", "1704067200.0004"),
        ("", "M7", "Jan 1 2024"),
        ("A", "1", "?"),
    ]
    legacy_df = make_dataset_df(
        spark, LEGACY_RATES, [dict(zip(RATES.key, key, strict=True)) for key in keys]
    )
    for _ in range(2):
        assert import_legacy_rates(legacy_df, store) == {"rates": 1, REJECTED_RATES: 2}
    assert collect_sorted_tuples(
        store.table("rates").read(), *RATES.key, "ingest_seq"
    ) == [("A", 16385, BASE_TIME, 2)]
    assert collect_sorted_tuples(
        store.table(REJECTED_RATES).read(), "time", "reason"
    ) == [
        ("?", "unreadable time"),
        ("Jan 1 2024", "unreadable symbol, unreadable timeframe"),
    ]
    with pytest.raises(SchemaError, match="close"):
        import_legacy_rates(legacy_df.drop("close"), store)


def test_all_invalid_rows_are_reported(spark, caplog):
    report_invalid_rows(spark.range(0), "never")
    report_invalid_rows(spark.range(5, 1_005), "odd ones")
    (message,) = caplog.messages
    assert message.startswith("odd ones: 5 is the first of 1000, all listed in ")
    assert values(spark.read.json(message.split()[-1]), "id") == list(range(5, 1_005))
    with pytest.raises(MissingDataError, match="first of 1000"):
        report_invalid_rows(spark.range(1_000), "odd ones", strict=True)
