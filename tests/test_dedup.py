import re

import pytest
from pyspark.sql.functions import col

from tests.support import (
    at,
    make_dataset_df,
    frame,
    physical_plan,
    settings,
    collect_sorted_tuples,
    values,
)
from tradelake import SchemaError
from tradelake.datasets import HISTORY_DEALS, LEGACY_RATES, RATES, TICKS
from tradelake.operators import dedup


def make_bar(day: int, close: float | None, symbol: str = "EURUSD") -> dict:
    return {"symbol": symbol, "timeframe": 1, "time": at(days=day), "close": close}


def make_scope(spark, schema: str, *rows: tuple) -> dedup.DedupScope:
    return dedup.DedupScope(frame(spark, f"{schema}, start_time timestamp_ntz", rows))


def test_keep_latest_preserves_nulls_in_latest_version(spark):
    versions = make_dataset_df(spark, RATES, [make_bar(0, 1.0), make_bar(0, None)])
    assert collect_sorted_tuples(dedup.keep_latest(versions, RATES.key), "close") == [
        (None,)
    ]


def test_key_columns_must_exist(spark):
    with pytest.raises(SchemaError, match="ticket"):
        dedup.keep_latest(make_dataset_df(spark, RATES, []), ["ticket"])


def test_filter_never_returns_superseded_versions(spark):
    versions = [(1, 5), (1, 0), (2, 0), (2, 5), (3, 0)]
    deals = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"ticket": ticket, "symbol": "A", "profit": x} for ticket, x in versions],
    )
    is_profitable = col("profit") > 0
    assert values(
        dedup.keep_latest_where(deals, ["ticket"], is_profitable), "ticket"
    ) == [2]
    for key in (["ticket"], ["symbol", "ticket"]):
        assert values(
            dedup.keep_last_selected(deals, key, lambda df: df.filter(is_profitable)),
            "ticket",
        ) == [2]
    assert dedup.keep_latest_where(deals, ["ticket"], col("profit") > 9).isEmpty()


def test_get_newer_versions_ignores_stale_rows(spark):
    stored_df = frame(
        spark, "ticket bigint, ingest_seq bigint", [(1, 5), (2, 5), (3, 5)]
    )
    incoming_df = frame(
        spark,
        "ticket bigint, ingest_seq bigint",
        [(1, 4), (2, 5), (3, 6), (3, 7), (4, 1)],
    )
    assert collect_sorted_tuples(
        dedup.get_newer_versions(incoming_df, stored_df, ["ticket"])
    ) == [(3, 7), (4, 1)]


def test_dedup_key_falls_back_when_columns_are_missing():
    assert dedup.choose_dedup_key(TICKS, ["symbol", "time", "time_msc"]) == (
        "symbol",
        "time_msc",
    )
    assert dedup.choose_dedup_key(TICKS, ["symbol", "time"]) == ("symbol", "time")
    assert dedup.choose_dedup_key(TICKS, ["time"]) is None


def test_deals_without_tickets_use_null_safe_millisecond_key(spark):
    symbol_times = [
        ("A", at(microseconds=100)),
        ("A", at(microseconds=900)),
        ("", None),
        (None, None),
        (None, None),
    ]
    deals = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"symbol": symbol, "time": time} for symbol, time in symbol_times],
    )
    deduped_df = dedup.deduplicate(deals.drop("ticket"), HISTORY_DEALS)
    assert collect_sorted_tuples(deduped_df, "ingest_seq", "versions") == [
        (2, 2),
        (3, 1),
        (5, 2),
    ]


def test_deduplicate_keeps_all_rows_without_usable_key(spark, caplog):
    deals = make_dataset_df(spark, HISTORY_DEALS, [{}, {}]).drop("ticket", "entry")
    assert values(dedup.deduplicate(deals, HISTORY_DEALS), "versions") == [1, 1]
    assert "no usable key" in caplog.text


@pytest.mark.parametrize(
    ("keep_first", "expected"), [(False, [3, 5, 6]), (True, [1, 4, 6])]
)
def test_timestamps_match_across_formats_or_as_text_if_unparseable(
    spark, keep_first, expected
):
    raw_times = [
        "2024-01-02",
        "1704153600",
        "2024-01-02T09:00:00+09:00",
        "n/a",
        "n/a",
        "pending",
    ]
    bars = make_dataset_df(
        spark,
        LEGACY_RATES,
        [{"symbol": "A", "timeframe": "1", "time": text} for text in raw_times],
    )
    assert (
        values(dedup.deduplicate(bars, LEGACY_RATES, keep_first), "ingest_seq")
        == expected
    )


def test_only_rows_in_a_scope_are_deduplicated(spark):
    duplicate_bars = [
        make_bar(day, close, symbol)
        for symbol in "ABC"
        for day in (0, 1)
        for close in (1.0, 2.0)
    ]
    scopes = [
        make_scope(spark, "symbol string", ("A", at(days=1))),
        make_scope(spark, "symbol string", ("B", at())),
    ]
    deduped_df = dedup.deduplicate_scoped(
        make_dataset_df(spark, RATES, duplicate_bars), RATES, scopes
    )
    assert values(deduped_df.filter("in_scope"), "ingest_seq") == [4, 6, 8]
    assert values(deduped_df.filter("NOT in_scope"), "ingest_seq") == [
        1,
        2,
        9,
        10,
        11,
        12,
    ]
    assert collect_sorted_tuples(
        dedup.deduplicate_scoped(deduped_df, RATES, scopes)
    ) == collect_sorted_tuples(deduped_df)


def test_scoped_dedup_keeps_bars_one_microsecond_apart(spark):
    bars = make_dataset_df(
        spark,
        RATES,
        [make_bar(0, 1.0), {**make_bar(0, 2.0), "time": at(microseconds=1)}],
    )
    assert (
        dedup.deduplicate_scoped(
            bars, RATES, [make_scope(spark, "symbol string", ("A", at()))]
        ).count()
        == 2
    )


def test_scoped_dedup_skips_unusable_scopes_and_falls_back_to_full_table(spark):
    bars = make_dataset_df(spark, RATES, [make_bar(0, 1.0), make_bar(0, 9.9)])
    unusable_scope = make_scope(spark, "venue string", ("X", at()))
    unmatched_scope = make_scope(spark, "symbol string", ("B", at()))
    assert values(
        dedup.deduplicate_scoped(bars, RATES, [unusable_scope, unmatched_scope]),
        "close",
    ) == [1.0, 9.9]
    assert values(dedup.deduplicate_scoped(bars, RATES, [unusable_scope]), "close") == [
        9.9
    ]


def test_small_incoming_batch_does_not_shuffle_large_table(spark):
    stored_df = spark.range(200_000).selectExpr("id AS ticket", "5L AS ingest_seq")
    incoming_df = frame(
        spark,
        "ticket bigint, ingest_seq bigint",
        [(1, 4), (2, 5), (199_999, 6), (200_000, 1)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        newer_df = dedup.get_newer_versions(incoming_df, stored_df, ["ticket"])
        assert values(newer_df, "ticket") == [199_999, 200_000]
        assert re.search("BroadcastHashJoin .* LeftSemi", physical_plan(newer_df))


def test_incoming_rows_are_shuffled_once_when_compared_with_large_table(
    spark, no_broadcasts
):
    stored_rows = [(1, 5), (2, 1), (2, 9), (None, 3), (4, None), (5, 2), (7, 1)]
    incoming_rows = [
        (1, 4),
        (1, 6),
        (1, 6),
        (2, 8),
        (None, 4),
        (3, 1),
        (3, 2),
        (4, 1),
        (4, 2),
        (5, None),
    ]
    stored_df, incoming_df = (
        frame(spark, "ticket bigint, ingest_seq bigint", versions)
        for versions in (stored_rows, incoming_rows)
    )
    newer_df = dedup.get_newer_versions(
        incoming_df.selectExpr("*", "2 * ingest_seq AS price"), stored_df, ["ticket"]
    )
    assert collect_sorted_tuples(newer_df) == [
        (None, 4, 8),
        (1, 6, 12),
        (3, 2, 4),
        (4, 2, 4),
        (5, None, None),
    ]
    assert "LeftAnti" not in physical_plan(newer_df)
    assert re.search("WindowGroupLimit .* Partial", physical_plan(newer_df))
