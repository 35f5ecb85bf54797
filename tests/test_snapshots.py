"""Tests for account snapshots and their reconciliation with the deal ledger."""

import pytest

from tests.support import (
    BASE_EPOCH_SECONDS,
    INF,
    NAN,
    at,
    make_dataset_df,
    frame,
    collect_sorted_tuples,
    values,
)
from tradelake.datasets import (
    HISTORY_DEALS,
    HISTORY_ORDERS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    TICKS,
)
from tradelake.operators import reconciliation, snapshots


def run(
    run_id: int, hour: int = 0, status: str = "ok", login: int | None = 1, **records
) -> dict:
    observed_at = BASE_EPOCH_SECONDS + hour * 3_600
    return {
        "run_id": run_id,
        "observed_at": observed_at,
        "status": status,
        "login": login,
        **records,
    }


def test_open_positions_use_latest_successful_run(spark):
    runs = [
        run(1),
        run(2),
        run(3, status="error"),
        run(4, login=2),
        run(5, login=2),
        run(6, login=None),
    ]
    snapshots_df = frame(
        spark,
        "run_id bigint, ticket bigint",
        [(run_id, run_id * 10) for run_id in (1, 2, 2, 3, 4, 6, 99)],
    )
    positions_df = snapshots.open_positions(
        snapshots_df, make_dataset_df(spark, SNAPSHOT_RUNS, runs)
    )
    assert collect_sorted_tuples(positions_df, "login", "ticket", "magic") == [
        (1, 20, None),
        (1, 20, None),
    ]
    assert snapshots.POSITION_COLUMNS.items() <= dict(positions_df.dtypes).items()


def test_snapshots_keep_same_second_runs_and_exclude_failed_runs(spark):
    runs = [
        run(1, 5, account={"balance": 1.0}),
        run(2, 5, account={}),
        run(3, 4, account={"balance": 3.0}),
    ]
    runs = make_dataset_df(
        spark,
        SNAPSHOT_RUNS,
        [*runs, run(4, 5, "error", account={"balance": 99.0}), run(5, 6)],
    )
    assert values(snapshots.record_series(runs, "account"), "run_id") == [1, 2, 3]
    assert collect_sorted_tuples(
        snapshots.account_overview(runs), "run_id", "balance"
    ) == [(2, None)]


def test_account_gauges_use_latest_reading_regardless_of_run_status(spark):
    runs = [
        run(1, account={"balance": 5.0}, terminal={"connected": True}),
        run(2, status="error", account={}),
    ]
    gauges_df = snapshots.account_gauges(
        make_dataset_df(spark, SNAPSHOT_RUNS, [*runs, run(3, login=2)])
    )
    actual = collect_sorted_tuples(
        gauges_df, "login", "balance", "connected", "trade_allowed", "failed_runs"
    )
    assert actual == [(1, 0.0, 1.0, 0.0, 1), (2, None, None, None, 0)]


@pytest.mark.parametrize(
    ("held", "side"),
    [
        ([(0, 0.1), (0, 0.2)], "long"),
        ([(1, 0.1), (9, None)], "short"),
        ([(0, 0.3), (1, 0.1)], None),
        ([(0, 0.1), (0, None)], None),
        ([(0, NAN)], None),
    ],
)
def test_position_side(spark, held, side):
    rows = [(1, "A", position_type, volume, 7) for position_type, volume in held] + [
        (1, "A", 1, 5.0, 9)
    ]
    positions_df = frame(
        spark, "login int, symbol string, type int, volume double, magic int", rows
    )
    assert values(snapshots.position_sides(positions_df, magic=7), "side") == [side]
    assert snapshots.position_sides(positions_df.drop("magic"), magic=7).isEmpty()


def test_drawdown_is_measured_from_running_peak(spark):
    equity_runs = [
        run(n, n * 5, account={"equity": equity})
        for n, equity in enumerate([100, 50, INF, 400, 300, 500])
    ]
    negative_equity_runs = [
        run(10, login=2, account={"equity": -5}),
        run(11, login=2, account={"equity": -9}),
    ]
    drawdowns_df = snapshots.equity_drawdown(
        make_dataset_df(spark, SNAPSHOT_RUNS, equity_runs + negative_equity_runs)
    )
    assert collect_sorted_tuples(drawdowns_df) == [
        (1, 5, 500, 100, 0.5),
        (2, 2, -5, 4, None),
    ]


def test_outages_span_runs_with_unknown_connection_state(spark):
    states = [True, False, None, False, True, False]
    runs = [
        run(hour, hour, terminal={"connected": state})
        for hour, state in enumerate(states)
    ]
    runs.append(run(9, 2, "error", terminal={"connected": True}))
    outages_df = snapshots.terminal_outages(make_dataset_df(spark, SNAPSHOT_RUNS, runs))
    assert collect_sorted_tuples(
        outages_df, "first_run_id", "run_count", "outage_seconds"
    ) == [(1, 2, 3 * 3_600), (5, 1, None)]


def test_deals_are_assigned_to_first_run_at_or_after_deal_time(spark):
    balances = [
        (1, 0, 100.0),
        (2, 1, NAN),
        (3, 2, 110.0),
        (4, 2, 110.0),
        (5, 30, 100.0),
    ]
    runs_df = make_dataset_df(
        spark,
        SNAPSHOT_RUNS,
        [run(n, hour, account={"balance": b}) for n, hour, b in balances],
    )
    profits = [
        (at(), 7.0),
        (at(hours=2), 10.5),
        (at(hours=2, microseconds=1), -1.0),
        (at(hours=31), 3.0),
        (None, 1.0),
    ]
    deals_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"login": 1, "time": t, "profit": p, "fee": -0.5} for t, p in profits],
    )
    periods_df = reconciliation.reconcile_balances(runs_df, deals_df).drop("login")
    assert collect_sorted_tuples(periods_df) == [
        (3, 1, 1_000, 1_000, 0),
        (4, 0, 0, 0, 0),
        (5, 1, -1_000, -150, -850),
    ]


def test_fill_statuses(spark):
    orders = [
        {"ticket": n, "volume_initial": 0.3, "volume_current": 0.0 if n < 4 else None}
        for n in range(1, 5)
    ]
    fills = [(1, 0.1), (1, 0.2), (3, 0.4), (5, 1.0), (0, 1.0)]
    deals_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"order_ticket": n, "volume": v, "type": 0} for n, v in fills],
    )
    reconciled_df = reconciliation.reconcile_fills(
        make_dataset_df(spark, HISTORY_ORDERS, orders), deals_df
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(reconciled_df, "order_ticket", "status")
    ]
    assert statuses == ["matched", "underfilled", "overfilled", "unknown", "no_order"]


def test_slippage_never_falls_back_to_an_older_quote(spark):
    quotes = [(100, 1.0, 2.0), (200, 3.0, 0.0)]
    ticks_df = make_dataset_df(
        spark,
        TICKS,
        [
            {"symbol": "A", "time_msc": t, "bid": bid, "ask": ask}
            for t, bid, ask in quotes
        ],
    )
    trades = [(99, 0), (100, 0), (250, 0), (90_000_000, 1), (None, 1)]
    base_deal = {"symbol": "A", "price": 2.5}
    rows = [
        {**base_deal, "ticket": n, "time_msc": time, "type": deal_type}
        for n, (time, deal_type) in enumerate(trades)
    ]
    slippage_df = reconciliation.deal_slippage(
        make_dataset_df(spark, HISTORY_DEALS, rows), ticks_df
    )
    expected = [
        (0, None, None),
        (1, 0, 0.5),
        (2, 50, None),
        (3, 89_999_800, 0.5),
        (4, None, None),
    ]
    assert (
        collect_sorted_tuples(slippage_df, "ticket", "quote_age_ms", "slippage")
        == expected
    )


def test_open_volume_ignores_closed_positions_and_later_deals(spark):
    trades = [
        (1, 0, 0.1, 0),
        (1, 0, 0.2, 0),
        (1, 1, 0.3, 2),
        (2, 0, 1.0, 0),
        (2, 1, 1.0, 1),
        (3, 1, 2.0, 1),
    ]
    rows = [
        {
            "login": 1,
            "position_id": p,
            "type": deal_type,
            "volume": v,
            "time": at(hours=h),
        }
        for p, deal_type, v, h in trades
    ]
    positions_df = make_dataset_df(
        spark,
        POSITION_SNAPSHOTS,
        [{"run_id": 1, "position_id": 1, "type": 0, "volume": 0.3}],
    )
    runs_df = make_dataset_df(spark, SNAPSHOT_RUNS, [run(1, hour=1)])
    volumes_df = reconciliation.reconcile_open_volume(
        make_dataset_df(spark, HISTORY_DEALS, rows), positions_df, runs_df
    )
    assert collect_sorted_tuples(volumes_df) == [
        (1, 1, 0.3, 0.3, True),
        (1, 3, -2.0, 0.0, False),
    ]
