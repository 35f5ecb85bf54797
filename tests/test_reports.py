"""Tests for reports, using feeds small enough to compute the expected results by hand."""

import pytest

from tests.support import (
    BASE_EPOCH_SECONDS,
    NAN,
    at,
    write_feed_file,
    make_dataset_df,
    physical_plan,
    recording_writes,
    collect_sorted_tuples,
    values,
)
from tradelake.cli import main
from tradelake.datasets import (
    CLOCK_POLLS,
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_REQUESTS,
    POSITION_SNAPSHOTS,
    RATES,
    SNAPSHOT_RUNS,
    SYMBOLS,
    TICKS,
)
from tradelake.jobs import exports, views
from tradelake.jobs.metadata import snapshot_symbols
from tradelake.jobs.recording import record_snapshots
from tradelake.jobs.update import store_newer_versions
from tradelake.operators.quotes import prune_ticks_for_asof_join
from tradelake.operators.receipts import execution_receipts
from tradelake.plans import accounts, clocks, ledger, market, outputs, trading

MANY_SYMBOLS = [f"S{number:02}" for number in range(25)]


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def desk(feed):
    """Return a feed directory with three snapshot runs for account 7 (the last one failed) and one for account 8."""
    run_rows = (
        (1, 100, "ok", 7),
        (2, 200, "ok", 7),
        (3, 300, "error", 7),
        (4, 200, "ok", 8),
    )
    runs = records("run_id observed_at status login", *run_rows)
    write_feed_file(
        feed,
        SNAPSHOT_RUNS,
        [{**run, "account": {"equity": 100.0, "margin_free": 50.0}} for run in runs],
    )
    positions = records(
        "run_id ticket position_id symbol volume profit",
        (1, 10, 10, "A", 1.0, 5.0),
        (2, 11, 11, "A", 2.0, -1.0),
        (2, 12, 12, "A", 0.5, None),
        (2, 13, 13, "B", None, None),
        (3, 14, 14, "A", 9.0, 9.0),
        (4, 15, 15, "A", 4.0, 3.5),
    )
    write_feed_file(
        feed,
        POSITION_SNAPSHOTS,
        [{**position, "type": 0, "sl": 0.0} for position in positions],
    )
    history_rows = (
        (1, 7, 10, "A"),
        (2, 7, 11, "A"),
        (3, 8, 11, "A"),
        (4, 7, 12, "A"),
        (4, 8, 15, "B"),
    )
    history = records("ticket login position_id symbol", *history_rows)
    write_feed_file(feed, HISTORY_DEALS, [{**deal, "time": at()} for deal in history])
    write_feed_file(
        feed,
        HISTORY_ORDERS,
        [{**order, "time_setup": BASE_EPOCH_SECONDS} for order in history],
    )
    write_feed_file(
        feed,
        TICKS,
        [
            {"symbol": symbol, "time": at(), "time_msc": 5, "bid": 1.0, "ask": 3.0}
            for symbol in "AB"
        ],
    )
    write_feed_file(
        feed,
        SYMBOLS,
        [
            {"symbol": symbol, "time": at(), "digits": 2, "volume_min": 1.0}
            for symbol in "AB"
        ],
    )
    write_feed_file(
        feed,
        ORDER_REQUESTS,
        records("request_id login symbol", (1, 7, "A"), (2, 7, "B")),
    )
    bars = [(0, 1.0), (1, 2.0), (1, 2.5), (4, 3.0)]
    write_feed_file(
        feed,
        RATES,
        [
            {"symbol": "A", "timeframe": 1, "time": at(minutes=m), "close": close}
            for m, close in bars
        ],
    )
    return feed.folder


def test_floating_profit_sums_across_accounts_per_snapshot_time(spark, desk):
    expected = [(100, "A", 5.0, 1), (200, "A", 2.5, 3), (200, "B", None, 1)]
    assert collect_sorted_tuples(accounts.floating_profit(spark, desk)) == expected


def test_position_gauges_treat_null_amounts_as_zero(spark, desk):
    assert collect_sorted_tuples(accounts.position_gauges(spark, desk)) == [
        (7, "A", -1, 2.5),
        (7, "B", 0, 0),
        (8, "A", 3.5, 4),
    ]


@pytest.mark.parametrize(
    "report", [ledger.deals_of_open_positions, ledger.orders_of_open_positions]
)
def test_history_joins_only_to_open_positions_of_same_account(spark, desk, report):
    assert collect_sorted_tuples(report(spark, desk), "ticket", "login", "run_id") == [
        (2, 7, 2),
        (4, 8, 4),
    ]


def test_market_panel_uses_half_open_range_truncated_to_seconds(spark, desk):
    start_ms, end_ms = (
        (BASE_EPOCH_SECONDS + seconds) * 1_000 + 500 for seconds in (60, 240)
    )
    assert collect_sorted_tuples(
        outputs.market_panel(spark, desk, start_ms, end_ms), "time", "close"
    ) == [(BASE_EPOCH_SECONDS + 60, 2.5)]


def test_feed_health_reports_invalid_quotes_latency_and_staleness(spark, feed):
    quotes = [
        ("A", 0, 9, 2.0, 1.0),
        ("A", 10, 11, NAN, 1.0),
        ("A", 5, 5, 1.0, None),
        ("B", 70, 72, 1.0, 1.0),
    ]
    rows = [
        (symbol, at(seconds=time), at(seconds=received), bid, ask)
        for symbol, time, received, bid, ask in quotes
    ]
    write_feed_file(feed, TICKS, records("symbol time received_at bid ask", *rows))
    expected = [
        ("A", 3, 2, 1, 9, at(seconds=10), 60),
        ("B", 1, 0, 0, 2, at(seconds=70), 0),
    ]
    assert (
        collect_sorted_tuples(market.tick_feed_health(spark, feed.folder)) == expected
    )


def test_clock_offset_change_is_detected_at_next_successful_calibration(spark, feed):
    polls = [
        {
            "attempt_id": day,
            "host_time": at(seconds=host_sec),
            "time": BASE_EPOCH_SECONDS + host_sec + offset,
            "poll_seq": host_sec,
        }
        for day, offset in enumerate([7_200, 7_200, 8_000, 10_800, 10_800])
        for host_sec in range(day * 86_400, day * 86_400 + 3)
    ]
    common_fields = {"server": "S", "phase": "calibrate", "symbol": "A", "bid": 1.0}
    write_feed_file(feed, CLOCK_POLLS, [poll | common_fields for poll in polls])
    assert collect_sorted_tuples(clocks.clock_offset_changes(spark, feed.folder)) == [
        ("S", 3, at(days=3, seconds=2), 7_200, 10_800)
    ]


def test_reports_apply_symbol_group_and_ticket_filters(spark, desk):
    assert values(
        accounts.open_positions_now(spark, desk, ["A"], "*", [11, 13, 14]), "ticket"
    ) == [11]
    assert values(
        ledger.recent_deals(spark, desk, end=at(), symbols=["A", "B"], group="A*"),
        "ticket",
    ) == [1, 2, 3]
    for report in (
        trading.minimum_margins,
        market.latest_spread_ratio,
        trading.trailing_stop_updates,
    ):
        assert values(report(spark, desk, symbols="B"), "symbol") == ["B"]


@pytest.mark.parametrize(
    "report", [trading.group_margin_ratio, trading.close_positions_preview]
)
def test_group_filter_is_pushed_down_to_tick_scan(spark, desk, report):
    with recording_writes(spark) as plans:
        plans.append(physical_plan(report(spark, desk, "A*")))
    scans = [
        line for plan in plans for line in plan.splitlines() if "ticks.parquet" in line
    ]
    assert scans and all("StringStartsWith(symbol,A)" in scan for scan in scans)


def test_store_reports_match_feed_reports_without_modifying_store(
    spark, feed, store, desk
):
    record_snapshots(feed, store)
    for dataset in (RATES, TICKS, HISTORY_ORDERS):
        store_newer_versions(store, dataset, feed.read(dataset))
    files_before = sorted(store.path.rglob("*"))
    assert collect_sorted_tuples(market.series_overview(spark, store)) == [
        ("A", 1, "rate_A__1", 3, at(minutes=1), 2.5, 1, 2, 5, 1.0)
    ]
    for report in (
        ledger.orders_of_open_positions,
        accounts.account_series,
        accounts.open_positions_now,
    ):
        assert collect_sorted_tuples(report(spark, store)) == collect_sorted_tuples(
            report(spark, desk)
        )
    views.create_series_views(store, ["rate_A__1"])
    assert sorted(store.path.rglob("*")) == files_before


def test_all_skipped_records_are_reported(spark, feed, store, tmp_path):
    write_feed_file(
        feed,
        RATES,
        [
            {"symbol": symbol, "timeframe": 45, "time": at(), "login": 1}
            for symbol in MANY_SYMBOLS
        ],
    )
    write_feed_file(feed, SNAPSHOT_RUNS, [{"run_id": 1, "status": "ok", "login": 1}])
    write_feed_file(
        feed,
        POSITION_SNAPSHOTS,
        [
            {"run_id": 1, "symbol": symbol, "type": 0, "volume": 1.0}
            for symbol in MANY_SYMBOLS
        ],
    )
    for dataset in (SYMBOLS, TICKS, ORDER_REQUESTS):
        write_feed_file(feed, dataset, [])

    for report in (
        "positions_margin_by_symbol",
        "collect_closed_rates_across_accounts",
    ):
        assert (
            main(
                [
                    "report",
                    report,
                    "--feed",
                    str(feed.folder),
                    "--path",
                    f"{tmp_path}/{report}.json",
                ],
                spark,
            )
            == 0
        )
        assert (
            values(spark.read.json(f"{tmp_path}/{report}.skipped.json"), "symbol")
            == MANY_SYMBOLS
        )
    exports.export_gaps(feed.read(RATES), tmp_path / "gaps.json")
    assert values(spark.read.json(f"{tmp_path}/gaps.skipped.json"), "series_name") == [
        f"rate_{s}__45" for s in MANY_SYMBOLS
    ]
    snapshot_symbols(feed, store, MANY_SYMBOLS, at())
    assert (
        values(
            spark.read.json(
                f"{store.path}/_monitoring/skipped/symbols-20240101T000000.json"
            ),
            "symbol",
        )
        == MANY_SYMBOLS
    )


def test_asof_join_pruning_keeps_all_ticks_in_deal_minute_and_last_tick_of_other_minutes(
    spark,
):
    ticks_df = make_dataset_df(
        spark,
        TICKS,
        [{"symbol": "A", "time_msc": second * 1_000} for second in range(180)],
    )
    deals_df = make_dataset_df(
        spark, HISTORY_DEALS, [{"symbol": "A", "time_msc": 61_500}]
    )
    assert set(values(prune_ticks_for_asof_join(ticks_df, deals_df), "time_msc")) == {
        *range(59_000, 120_000, 1_000),
        179_000,
    }


def test_response_must_be_single_json_object_and_may_have_duplicate_keys(spark):
    # Synthetic test data: no broker is known to return these responses.
    status_by_response = {
        '{"retcode":10009},{}] junk': "failed",
        '{"retcode":10009},{"_seal":""}]': "failed",
        "{'retcode':10009}": "failed",
        '[{"retcode":10009}]': "failed",
        '{"retcode":10009,"x":1,"x":2}': "filled",
        '{"retcode":1,"x":{"y":1,"y":2},"retcode":10008}': "placed",
        " {} ": "malformed",
    }
    requests = [
        {"request_id": i, "dry_run": False, "response": response}
        for i, response in enumerate(status_by_response)
    ]
    receipts_df = execution_receipts(make_dataset_df(spark, ORDER_REQUESTS, requests))
    assert collect_sorted_tuples(receipts_df, "request_id", "status") == list(
        enumerate(status_by_response.values())
    )


def test_volume_is_preserved_when_step_count_overflows_integer(spark, feed):
    write_feed_file(
        feed, ORDER_REQUESTS, [{"request_id": 1, "symbol": "A", "volume": 1e18}]
    )
    write_feed_file(
        feed,
        SYMBOLS,
        [{"symbol": "A", "volume_min": 0.01, "volume_step": 0.01, "volume_max": 0.0}],
    )
    assert values(
        trading.normalize_order_volumes(spark, feed.folder), "normalized_volume"
    ) == [1e18]
